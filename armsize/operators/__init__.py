"""DataFrame operators, from cohort selection to experiment sizing. None opens a source directly."""
