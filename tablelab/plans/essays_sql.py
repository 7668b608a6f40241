"""DuckDB reference queries for the jobs in ``essays`` that do not train a model."""

from tablelab.plans.common_sql import ESSAYS, format_each

_CONCATENATED_ESSAYS = (
    f"""concat_ws(' ', {format_each("if({0} = 'missing', '', {0})", ESSAYS)})"""
)

ESSAY_CLEAN_TEXT = f"""
SELECT profile_id, regexp_replace({_CONCATENATED_ESSAYS}, '&nbsp;|<[^>]*>|[^A-Za-z''|]', ' ', 'g') AS words
FROM member_profiles
"""

_WITH_TERMS = f"""
WITH split AS (
    SELECT profile_id, string_split(lower(words), ' ') AS parts FROM ({ESSAY_CLEAN_TEXT})),
occurrences AS (
    SELECT * FROM (SELECT profile_id, unnest(parts) AS term, generate_subscripts(parts, 1) AS place
                   FROM split)
    WHERE length(term) >= 4 AND term NOT IN (SELECT lower(word) FROM stop_words)),
terms AS (
    SELECT term, count(DISTINCT profile_id) AS n_profiles, count(*) AS n_tokens
    FROM occurrences GROUP BY term HAVING n_profiles >= 5)
"""

ESSAY_TOKENS = f"""{_WITH_TERMS}
SELECT profile_id, coalesce(list(term ORDER BY place) FILTER (term IS NOT NULL), []) AS tokens,
       count(term)::INT AS n_tokens
FROM member_profiles LEFT JOIN occurrences USING (profile_id) GROUP BY profile_id
"""

ESSAY_VOCABULARY = f"""{_WITH_TERMS}
SELECT term, row_number() OVER (ORDER BY n_tokens DESC, term) - 1 AS term_index,
       n_profiles, n_tokens
FROM terms
"""

ESSAY_TERM_COUNTS = f"""{_WITH_TERMS}
SELECT profile_id, term, count(*) AS n FROM occurrences JOIN terms USING (term) GROUP BY ALL
"""

TOP_TERMS_BY_TOWN = f"""{_WITH_TERMS}
SELECT *, rank() OVER (PARTITION BY town ORDER BY n DESC)::INT AS term_rank
FROM (SELECT coalesce(town, 'missing') AS town, term, count(*) AS n
      FROM occurrences JOIN terms USING (term) JOIN member_profiles USING (profile_id)
      GROUP BY 1, 2)
QUALIFY term_rank <= 10
"""
