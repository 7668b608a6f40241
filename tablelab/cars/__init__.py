"""Analysis of the factors that affect fuel economy in car road tests."""
