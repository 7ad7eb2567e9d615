"""DataFrame-to-DataFrame operators: change feed, SCD2 history, enrichment and updates,
reports, seeding, and the skew-safe window helpers they share."""
