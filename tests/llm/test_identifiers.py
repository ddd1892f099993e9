from pyspark.sql import functions as F

from rekindle.llm.identifiers import find_mentions

# Test card numbers: they pass the Luhn check but do not belong to real accounts.
CARD = "4111 1111 1111 1111"
LONG_GROUPS = "3782 822463 10005"


def test_detects_formatted_card_number_adjacent_to_other_numbers(docs):
    cases = {
        f"pay {CARD} 12/26": (CARD, CARD),
        f"order 17 {CARD}.": (CARD, CARD),
        f"order 17 {CARD} 12 26": (CARD, CARD),
        f"{LONG_GROUPS} 09 27": (LONG_GROUPS, LONG_GROUPS),
        f"room 5 {LONG_GROUPS}": (LONG_GROUPS, LONG_GROUPS),
        f"in 2026 {CARD} 1226 was used": (f"2026 {CARD} 1226", CARD),
        f"alone {CARD}": None,
        "4111 1111 1111 1112 12/26": None,
        f"7 {CARD}1": None,
        f"7 1{CARD}": None,
        f"{CARD} " + "4000 " * 50_000: None,
    }
    cases |= {
        " ".join(str(year + offset) for offset in range(5)): None
        for year in range(1980, 2030)
    }
    card_mentions = F.filter(
        find_mentions(F.col("text")), lambda mention: mention.kind == "joined_card"
    )
    rows = sorted(docs(*cases).select("doc_id", card_mentions.alias("found")).collect())
    for row, (text, expected) in zip(rows, cases.items(), strict=True):
        actual = [
            (text[mention.start : mention.end], mention.entity) for mention in row.found
        ]
        assert actual == (
            [(expected[0], expected[1].replace(" ", ""))] if expected else []
        ), text[:60]
