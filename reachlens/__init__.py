"""reachlens: campaign analytics for card issuers on Apache Spark.

The library turns raw, text-typed feeds of customers, accounts, cards,
merchants, campaigns, campaign messages and card transactions into typed,
deduplicated staging tables, conformed dimensions and facts, a conversion
mart and campaign reports, and grades the data with quality checks.

Every transform is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans and prunes the whole chain.
"""

__version__ = "0.1.0"
