"""Domain-agnostic DataFrame algorithms: joins, ranking, numbering, validation, models and pattern mining."""
