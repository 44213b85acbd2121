"""Jobs composed from the operators: audits, cleaning, analyses, reports."""
