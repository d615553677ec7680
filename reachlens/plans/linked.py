"""Customers linked through shared cards and accounts.

A card links its holder with the owner of its account; a transaction links
its customer with the holder of its card.  Ids are linked whether or not the
customer dimension knows them.  Groups are the connected components of all
links, which reveals households or rings that the dimension treats as
separate customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.operators.graph import connected_components


def customer_links(cards: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Undirected links (a, b) between two different, non-NULL customer ids."""
    card_owner = (cards.select("account_id", F.col("customer_id").alias("a"))
                       .join(accounts.select("account_id", F.col("customer_id").alias("b")),
                             "account_id")
                       .select("a", "b"))
    card_holder = (transactions.select("card_id", F.col("customer_id").alias("a"))
                               .filter(F.col("card_id").isNotNull() & F.col("a").isNotNull())
                               .distinct()
                               .join(cards.select("card_id", F.col("customer_id").alias("b")),
                                     "card_id")
                               .select("a", "b"))
    links = card_owner.unionByName(card_holder)
    return links.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))


def linked_customer_groups(cards: DataFrame, accounts: DataFrame,
                           transactions: DataFrame) -> DataFrame:
    """One row per linked customer id: its group (smallest id) and the group's size."""
    components = connected_components(customer_links(cards, accounts, transactions))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (components.join(sizes, "component")
                      .select(F.col("node").alias("customer_id"),
                              F.col("component").alias("group_id"), "group_size"))


# Reference SQL (DuckDB): the groups as a transitive closure of the links,
# written independently of the Spark code; the tests compare the two.
LINKED_CUSTOMER_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT c.customer_id AS a, acc.customer_id AS b
  FROM stg_cards c JOIN stg_accounts acc ON acc.account_id = c.account_id
  UNION ALL
  SELECT t.customer_id, c.customer_id
  FROM stg_transactions t JOIN stg_cards c ON c.card_id = t.card_id
), links AS (
  SELECT a, b FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
  UNION SELECT b, a FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
), reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
)
SELECT a AS customer_id, least(a, min(b)) AS group_id, count(DISTINCT b) AS group_size
FROM reach GROUP BY a
"""
