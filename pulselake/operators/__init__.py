"""General-purpose operators that Spark lacks, designed so that no single key's data has to fit in one task."""
