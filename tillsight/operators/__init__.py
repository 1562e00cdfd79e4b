"""DataFrame operators: cleaning, audits, revenue, customers, segments, markers."""
