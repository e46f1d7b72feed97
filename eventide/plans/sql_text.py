"""SQL fragments shared by the reference SQL of the text jobs.

They restate the text rules in DuckDB's dialect: fields split on commas with
trailing empty fields dropped, word tokens, a trim of code points up to
U+0020, and the integer and decimal patterns.
"""

# Fields of ``value``: trailing empty fields dropped; a line of only commas has none.
FIELDS = (
    "CASE WHEN value <> '' AND regexp_full_match(value, ',+') THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(value, ',+$', ''), ',') END"
)

# Word tokens of ``value``: lower-cased runs of ASCII letters, digits and '_'.
TOKENS = "list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'), lambda x: x <> '')"

# Trim of code points up to U+0020 on both ends; ``{x}`` is the expression.
TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

# An optional sign and digits; ``{x}`` is the expression.
INTEGER = r"regexp_full_match({x}, '[+-]?[0-9]+')"

# Optional sign, digits with at most one point, optional exponent; ``{x}`` is the expression.
DECIMAL = r"regexp_full_match({x}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
