"""DataFrame-to-DataFrame operators: staging, detectors, screens, features, marts, checks,
profiles, evaluation, scoring, explanation and retrieval."""
