"""DataFrame-to-DataFrame operators: cleansing, dimensions, facts, reports, checks, history."""
