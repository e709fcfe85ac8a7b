"""DataFrame -> DataFrame operators: audit, build, lookups, statistics,
dashboard panels, model evaluation, scoring and boundary simplification."""
