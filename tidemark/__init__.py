"""tidemark: a Spark-native marketplace warehouse.

Raw CSV deliveries become append-only bronze tables with batch lineage; bronze is
typed, validated and reduced to the current row per key (silver) with a
quarantine of rejected rows; silver feeds a star schema of orders and order items;
the star feeds daily-sales, seller, product, buyer, city and cohort marts and
dashboard reports.  Every step is a DataFrame function that Catalyst plans as a
whole; stored layers are plain Parquet (or JDBC for the warehouse copy).
"""
