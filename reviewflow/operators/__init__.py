"""DataFrame-to-DataFrame transforms: cleaning, validation, summaries, rules, reports."""
