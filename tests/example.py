"""A four-record sample export with hand-computed expected results; `|` represents a tab."""

from orderloom.schemas import EXPORT_HEADERS

# Covers a duplicate name, conflicting region, price and description, tied totals and rounding ties.
EXAMPLE_LINES = [
    "Zoe de Vries|1 Canal St|Leeds|UK|British Isles|Tea;Jam;Tea|Drinks;Spreads;Drinks"
    "|Hot;Sweet;Cold|2.5;1.15;9|1;50;1|20200105;20200115;20200125",
    "Al Ng|2 Main St|Austin|USA|North America|Jam|Spreads|Sweet|1.15|2|20200401",
    "Bo Li|3 Quay Rd|Cork|Ireland|British Isles|Tea;Tea|Drinks;Drinks|Hot;Hot|2.5;2.5|12;13"
    "|20210110;20210110",
    "Al Ng|4 Oak Ave|Boise|USA|Americas|Tea|Drinks|Hot|2.5|4|20200331",
]
# Synthetic records that are deliberately invalid.
INVALID_LINES = [
    "Mono|5 Elm|Cork|Ireland|Isles|Tea|Drinks|Hot|2.5|x|20200230",
    '"Cy Do|6 Elm',
]


def write_export(path, lines):
    path.write_text(
        "\n".join(["|".join(EXPORT_HEADERS.values()), *lines]).replace("|", "\t")
    )
    return str(path)
