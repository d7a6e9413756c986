"""Vocabulary and grammar for sales questions: phrases, their SQL templates and query patterns.

Each phrase has a single-character token type (`kind`), so a question reduces to a signature such as
`T#DBM` for "top 5 products by units". An entity's token type is a digit: the 1-based position of
its column in `ENTITY_COLUMNS`.
"""

from __future__ import annotations

_AMOUNT = "product_unit_price * quantity_ordered"
_NUMBERS = "one two three four five six seven eight nine ten eleven twelve".split()
_ORDINALS = "first second third fourth".split()
_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_COUNTABLE = "customers|buyers|products|order lines|orders|lines|returns|units"
_BEFORE_YEAR = (
    "in|during|for|of|since|from|to|through|until|before|after|between|and|or"
)
_COUNT = "(?:(?:total )?number of|count of|how many)(?: distinct| different| unique)?"

# Applied in order before tokenization. Periods are normalized to "year:start_month:month_count".
REWRITES = {
    **{word: str(number) for number, word in enumerate(_NUMBERS, 1)},
    **{
        f"(?:q{number}|{word} quarter)(?: of)? ([0-9]{{4}})": f"$1:{3 * number - 2}:3"
        for number, word in enumerate(_ORDINALS, 1)
    },
    **{
        f"{word}(?: of)? ([0-9]{{4}})": f"$1:{number}:1"
        for number, word in enumerate(_MONTHS, 1)
    },
    f"({_BEFORE_YEAR})(?: year)? ((?:19|20)[0-9]{{2}})": "$1 $2:1:12",
    f"^({_COUNTABLE}) (per|by|(?:for|in) (?:each|every))": "number of $1 $2",
    f"(most|fewest) ({_COUNTABLE})": "$1 number of $2",
}

_PERIOD = "([0-9]{4}):([0-9]+):([0-9]+)"
_START = "MAKE_DATE($1, $2, 1)"
_END = f"ADD_MONTHS({_START}, $3)"
_BOUND = "(-?[0-9]{1,30}(?:[.][0-9]{1,8})?)"

SALES = f"SUM({_AMOUNT}) AS total_sales"
HIGHEST_PRICE = "MAX(product_unit_price) AS highest_price"
LOWEST_PRICE = "MIN(product_unit_price) AS lowest_price"
# The lookbehind ensures that "the highest minimum price" still sorts descending.
ASCENDING_PATTERN = (
    "bottom|(?<!est )(?:lowest|minimum)|smallest|worst|fewest|least|cheapest"
)
MOST_EXPENSIVE_PATTERN = "dearest|priciest|most expensive"

_PERIODS = {
    "year": "YEAR(order_date) AS order_year",
    "quarter": "TRUNC(order_date, 'quarter') AS order_quarter",
    "month": "TRUNC(order_date, 'month') AS order_month",
}

# Token type -> phrase regex -> SQL template. If several phrases match, the first takes precedence.
PHRASES = {
    # Filler phrases, which are ignored.
    "": {
        "(?:of|across|over) all (?:customers|products|orders|regions|countries|categories)": "",
        "(?:a )?breakdown of|in total|overall|together|combined|which|what|placed|sold|ordered": "",
        "(?:are|is|was|were) there|did we (?:make|have|sell)|we ship to|we sell": "",
    },
    # Measures.
    "M": {
        "(?:how much )?(?:total )*(?:revenue|sales|turnover|spending|spend)": SALES,
        f"(?:total |{_COUNT} )?(?:units|quantity)": "SUM(quantity_ordered) AS units",
        f"(?:total|{_COUNT}) (?:order lines|orders|lines)|(?:order line|order|line) count": (
            "COUNT(*) AS order_lines"
        ),
        f"{_COUNT} (?:customers|buyers)|(?:customer|buyer) count": (
            "COUNT(DISTINCT customer_name) AS buyers"
        ),
        f"{_COUNT} products|product count": "COUNT(DISTINCT product_name) AS products",
        "(?:average|mean) (?:unit )?price": "AVG(product_unit_price) AS average_price",
        "(?:average|mean) (?:order line|order|line) (?:value|amount)": (
            f"AVG({_AMOUNT}) AS average_order_value"
        ),
    },
    # Measures that can also set a ranking's sort direction.
    "Y": {
        "(?:highest|maximum) (?:unit )?price": HIGHEST_PRICE,
        "(?:lowest|minimum) (?:unit )?price": LOWEST_PRICE,
    },
    # Filtered row counts (X), filtered rows (R) and all rows (L).
    "X": {f"{_COUNT} returns|return count": "quantity_ordered < 0"},
    "R": {"returns": "quantity_ordered < 0"},
    "L": {"order lines|orders|lines|table": ""},
    # Grouping keys: those that imply "by" (K) and plain dimensions (D).
    "K": {f"{unit}ly|{unit} by {unit}": sql for unit, sql in _PERIODS.items()}
    | {"daily|day by day": "order_date"},
    "D": {
        "regions?": "region",
        "country|countries": "country",
        "city|cities": "city",
        "(?:product )?(?:category|categories)": "product_category",
        "products?": "product_name",
        "customers?|buyers?": "customer_name",
        **{f"{unit}s?": sql for unit, sql in _PERIODS.items()},
        "weekdays?": "DATE_FORMAT(order_date, 'EEEE') AS weekday",
        "days?": "order_date",
    },
    # Filter conditions, combined with AND.
    "C": {
        f"since {_PERIOD}": f"order_date >= {_START}",
        f"from {_PERIOD} on(?:wards?)?": f"order_date >= {_START}",
        f"after {_PERIOD}": f"order_date >= {_END}",
        f"(?:before|prior to) {_PERIOD}": f"order_date < {_START}",
        "(?:without|excluding|not counting) returns": "quantity_ordered >= 0",
    },
    # Date ranges, combined with OR.
    "W": {
        f"from {_PERIOD} (?:to|through|until) {_PERIOD}": (
            f"order_date >= {_START} AND order_date < ADD_MONTHS(MAKE_DATE($4, $5, 1), $6)"
        ),
        f"between {_PERIOD} and {_PERIOD}": (
            f"order_date >= {_START} AND order_date < ADD_MONTHS(MAKE_DATE($4, $5, 1), $6)"
        ),
        f"(?:(?:in|during|for|of) )?{_PERIOD}": f"order_date >= {_START} AND order_date < {_END}",
    },
    # HAVING thresholds on the measure.
    "U": {
        f"(?:above|over|exceeding|(?:of )?(?:more|greater|higher) than) {_BOUND}": "> $1",
        f"(?:below|under|(?:of )?(?:less|fewer|lower) than) {_BOUND}": "< $1",
        f"(?:of )?at least {_BOUND}": ">= $1",
        f"(?:of )?at most {_BOUND}": "<= $1",
    },
    "T": {
        f"{MOST_EXPENSIVE_PATTERN}|top|best selling|best|biggest|largest|highest|most|{ASCENDING_PATTERN}": ""
    },
    "#": {"([0-9]{1,9})": "$1"},
    "E": {"per|(?:(?:for|of|in|within) )?(?:each|every)": ""},
    "B": {"(?:grouped |broken down |split )?by": ""},
    "H": {"with|has|have|had": ""},
    "O": {"outside(?: of)?|excluding|except|not in": ""},
    "I": {"in|for|to|of|from|how much did": ""},
    "A": {"and": ""},
    "V": {"or": ""},
    "*": {"all": ""},
}

# Conditions may appear anywhere and are stripped from the signature before pattern matching.
# "Or" can only combine date ranges, or entities from the same column.
_CONDITION = r"(?:C|W(?:[AV]?W)*|I?(\d)(?:[AV]?I?\1)*|O(\d)(?:[AV]?O?\2)*)"
CONDITIONS = rf"{_CONDITION}(?:A(?=[CWIO]))?"

_GROUPS = "(?:[BE]D|K)(?:A?[BE]?[DK])?"
_MEASURE = "[MYX]"
QUERY_PATTERNS = {
    "figure": f"(?:{_GROUPS})?(?:X|[MY](?:A[MY])*)(?:{_GROUPS})?",
    "bound": f"DH(?:{_MEASURE}U|UI?{_MEASURE})|{_MEASURE}{_GROUPS}U",
    "ranking": f"(?:#T|T#?)D(?:(?:B{_MEASURE})?(?:ED)?|EDB{_MEASURE})|#?DH(?:T{_MEASURE}|Y)(?:ED)?",
    "values": "[E*]?D",
    "rows": "[*]?[LR]",
}
