"""DataFrame operators: staging, dimensions, owners, rules, report, quality."""
