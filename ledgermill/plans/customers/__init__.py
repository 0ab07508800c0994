"""Customer summaries, cohorts and linked customer groups."""
