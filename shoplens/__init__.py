"""Analytics for an online shop on Apache Spark.

Typed ingestion of landing tables, data-quality checks, a star schema with dense surrogate keys,
KPI reports, business rules for pricing and search attribution, streaming aggregates and
funnel models, all expressed as DataFrame plans that Catalyst optimises and distributes.
"""
