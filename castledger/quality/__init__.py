"""Data quality audits of what the lenient loads drop, coerce or accept, and repairs for some of those issues."""
