"""Graph and table operators: scans, patterns, mutations, counts, analytics and algorithms."""
