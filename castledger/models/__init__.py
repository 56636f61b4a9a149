"""Statistical models for trends, effect estimation, missing-value imputation and casting recommendations."""
