"""DataFrame-to-DataFrame operators: calendar, odds, features, models, grading, root causes, reports."""
