"""DataFrame operators: hierarchy, recoding, measurement, scoring, search,
synthesis, audits and estimates."""
