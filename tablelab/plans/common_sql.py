"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

MEASURES = (
    "mpg",
    "cyl",
    "disp",
    "hp",
    "drat",
    "wt",
    "qsec",
    "vs",
    "am",
    "gear",
    "carb",
)
CATEGORIES = ("sex", "drinks", "drugs", "job", "religion", "ethnicity")
ESSAYS = tuple(f"essay{i}" for i in range(10))
PROFILE_FIELDS = ("profile_id", "age", "height", "income", *CATEGORIES, "town", *ESSAYS)

# Maps each ethnicity indicator column to the value it flags.
ETHNICITY_FLAGS = {
    "ethnicity_asian": "asian",
    "ethnicity_middleeastern": "middle eastern",
    "ethnicity_black": "black",
    "ethnicity_nativeamerican": "native american",
    "ethnicity_indian": "indian",
    "ethnicity_pacificislander": "pacific islander",
    "ethnicity_hispaniclatin": "hispanic / latin",
    "ethnicity_white": "white",
    "ethnicity_other": "other",
}


def format_each(template: str, columns: tuple[str, ...], separator: str = ", ") -> str:
    """Substitute each column for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(column) for column in columns)


def unpivot_sql(
    table: str, columns: tuple[str, ...], id_cols_sql: str = "", value: str = "{0}"
) -> str:
    """Build a query that unpivots ``table`` to its ID columns plus ``(name, place, value)``."""
    return " UNION ALL ".join(
        f"SELECT {id_cols_sql} '{column}' AS name, {position} AS place, {value.format(column)} AS value"
        f" FROM {table}"
        for position, column in enumerate(columns)
    )


def is_decimal(expr: str) -> str:
    return rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def parse_decimal(expr: str) -> str:
    return f"CASE WHEN {is_decimal(expr)} THEN try_cast(trim({expr}) AS DOUBLE) END"


def parse_integer(expr: str, data_type: str) -> str:
    is_integer = rf"regexp_full_match({expr}, ' *[+-]?\d+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {data_type}) END"


def uniform_hash_sql(salt: str, key: str = "profile_id") -> str:
    return (
        f"(('0x' || left(md5('42:{salt}:' || {key}), 8))::BIGINT / 4294967296::DOUBLE)"
    )


def clean_profiles_sql(raw_table: str) -> str:
    """Build a query that cleans raw profiles and adds the label, essay length, split and fold."""
    return f"""
        SELECT * REPLACE (
                   {parse_decimal("height")} AS height,
                   {parse_decimal("nullif(income, '-1')")} AS income,
                   {format_each("coalesce({0}, 'missing') AS {0}", CATEGORIES)}),
               coalesce(job IN ('student', 'unemployed', 'retired'), false)::INT AS not_working,
               length(concat_ws(' ', {", ".join(ESSAYS)}))::INT AS essay_length,
               CASE WHEN {uniform_hash_sql("split")} < 0.8 THEN 'training'
                    WHEN profile_id IS NOT NULL THEN 'testing' END AS split,
               floor(10 * {uniform_hash_sql("fold")})::INT + 1 AS fold
        FROM {raw_table}"""


def csv_fields(archive: str) -> str:
    """Build a query that splits archived CSV records into ``fields``, with empty fields as NULL."""
    field_pattern = r'(?:"(?:[^"]|"")*")?[^,\n]*'
    return rf"""
        SELECT file_id, written_at,
               [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM (SELECT file_id, written_at,
                     unnest([regexp_replace(line, '\r\z', '')
                             FOR line IN regexp_extract_all(csv_text, '{field_pattern}(?:,{field_pattern})*')
                             IF line NOT IN ('', chr(13))][2:]) AS record
              FROM {archive})"""


def histogram_sql(query: str, n_bins: int) -> str:
    """Build a query for the equal-width histogram of column ``x`` in ``query``."""
    return f"""
        SELECT bin, low + bin * width AS lower_edge, count(*) AS n
        FROM (SELECT *, if(width = 0, 0, least(floor((x - low) / width), {n_bins - 1}))::INT AS bin
              FROM (SELECT x, min(x) OVER () AS low, (max(x) OVER () - low) / {n_bins} AS width
                    FROM ({query}) WHERE isfinite(x)))
        GROUP BY bin, low, width"""


def raw_file_profiles(archive: str) -> str:
    """Build a subquery that reads profiles from archived files, with all fields as strings."""
    select_list = ", ".join(
        f"fields[{i + 1}] AS {name}" for i, name in enumerate(PROFILE_FIELDS)
    )
    return f"(SELECT {select_list} FROM ({csv_fields(archive)}))"


def file_profiles(archive: str) -> str:
    """Build a subquery that reads, casts and cleans profiles from archived files."""
    casts = f"{parse_integer('profile_id', 'BIGINT')} AS profile_id, {parse_integer('age', 'INT')} AS age"
    typed_profiles = f"(SELECT * REPLACE ({casts}) FROM {raw_file_profiles(archive)})"
    return f"({clean_profiles_sql(typed_profiles)})"


PROFILES = f"({clean_profiles_sql('member_profiles')})"

FILE_PROFILES = file_profiles("profile_files")

FINITE_CARS = f"""(
    SELECT * REPLACE ({format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", MEASURES)}) FROM cars)"""

RELIGION_WORD = "regexp_extract(religion, '^[A-Za-z0-9_]+')"

RATE_WITH_INTERVAL = """
    count(*) AS n, avg(not_working) AS prop, sqrt(prop * (1 - prop) / n) AS se,
    prop - 1.96 * se AS ci_low, prop + 1.96 * se AS ci_high"""

PEARSON = """CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                  THEN corr(a.value, b.value) END"""


def pairwise_correlation_sql(table: str, columns: tuple[str, ...]) -> str:
    """Build a query returning ``(x, y, x_place, y_place, n, r)`` for all ordered column pairs."""
    columns_sql = f"(SELECT unnest({list(columns)}) AS name, unnest(range({len(columns)})) AS place)"
    return f"""
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {table}),
        present AS (SELECT * FROM ({unpivot_sql("numbered", columns, "id,", "{0}::DOUBLE")})
                    WHERE isfinite(value)),
        found AS (SELECT a.name AS x, b.name AS y, count(*) AS n, {PEARSON} AS r
                  FROM present a JOIN present b USING (id) GROUP BY a.name, b.name)
        SELECT p.name AS x, q.name AS y, p.place AS x_place, q.place AS y_place,
               coalesce(n, 0) AS n, r
        FROM {columns_sql} p JOIN {columns_sql} q ON true
        LEFT JOIN found ON found.x = p.name AND found.y = q.name"""
