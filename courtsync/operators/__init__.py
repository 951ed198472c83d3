"""Table-to-table operators: gap finding, shaping, merging and auditing."""
