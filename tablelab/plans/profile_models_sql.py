"""DuckDB reference query for the only ``profile_models`` job that does not fit a model."""

from tablelab.plans.common_sql import PROFILES, format_each

_ENCODED_COLUMNS = ("sex", "drinks", "drugs")
_LEVELS = """(SELECT list({0} ORDER BY n DESC, {0})
              FROM (SELECT {0}, count(*) AS n FROM aged GROUP BY {0})) AS {0}_levels"""
_INDICATORS = "[(level = {0})::DOUBLE FOR level IN array_pop_back({0}_levels)]"

FORMULA_DESIGN_MATRIX = f"""
WITH aged AS (SELECT * FROM {PROFILES} WHERE age IS NOT NULL)
SELECT profile_id, not_working,
       [age::DOUBLE] || {format_each(_INDICATORS, _ENCODED_COLUMNS, " || ")} || [essay_length::DOUBLE] AS features
FROM (SELECT *, {format_each(_LEVELS, _ENCODED_COLUMNS)} FROM aged)
"""
