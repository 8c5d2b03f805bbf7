"""Small synthetic input tables. All names, parties and speeches are fictional."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT_COLUMNS = (
    "member_name",
    "political_party",
    "parliamentary_period",
    "parliamentary_sitting",
    "member_region",
    "member_gender",
    "roles",
    "speech",
)
SPEECHES_SCHEMA = pa.schema(
    [("speech_id", pa.int64()), ("shard", pa.int32())]
    + [(name, pa.string()) for name in TEXT_COLUMNS]
    + [("cleaned_speech", pa.list_(pa.string()))]
)
FEED_SCHEMA = pa.schema(
    [("delivery_id", pa.int64()), ("speech_id", pa.int64())]
    + [("sent_at", pa.timestamp("us")), ("spoken_at", pa.timestamp("us"))]
    + [(name, pa.string()) for name in (*TEXT_COLUMNS[:3], "cleaned_speech")]
)

FIRST_ID = 5_000_000_000
START = datetime(2024, 3, 30)
PARTIES = ["blue", "green", "red", "ώχρα"]
SUBJECTS = ["farm", "ship", "bank", "νόμος", "school"]
STOP_WORD_LINES = [
    "the",
    "THE",
    "of",
    "and ",
    " ",
    "one,two",
    "ΤΟΥΣ",
    "it's",
    "a\\b",
    "${x}",
    "unsaid",
]

EDGE_CASE_TEXTS = [
    None,
    [],
    [None],
    [""],
    ["", ""],
    ["the", "OF"],
    ["farm1"],
    ["The", "farm1", "FARM1"],
    ["farm1,Ship2,,the,bank3"],
    ["farm1,", None, "ship1 ", "and", "and ", " "],
    ["ΝΌΜΟΣ1", "ΛΟΓΟΣ", "λογος", "ΤΟΥΣ", "τους", "νόμος1", "ός"],
    ["3,1", '"quoted"', "a\\b", "it's", "${x}", "𝔸𝔹", "𝔸𝔹ℂ", "ｚｚｚ", "x" * 700],
    ["neverseen", "elsewhere"],
    [f"bank{n % 17}" for n in range(1500)],
]
EDGE_CASE_SPEAKERS = [
    (None, None),
    (None, "red"),
    ("", ""),
    ("NULL", "null"),
    ('Doe, "Jo"', "Red"),
    ("two\nlines ", "red "),
    ("μαντορ άννα", "blue"),
    ("ΜΑΝΤΟΡ ΑΝΝΑ", None),
]


def make_speech(
    speech_offset: int, words: list[str | None] | str | None, **columns
) -> dict:
    """Build a row of the speeches table. If ``words`` is a string, split it on whitespace."""
    return {
        **dict.fromkeys(TEXT_COLUMNS, "text"),
        "speech_id": FIRST_ID + speech_offset,
        "shard": 0,
        "member_name": "ann",
        "political_party": "red",
        "cleaned_speech": words.split() if isinstance(words, str) else words,
    } | columns


def make_delivery(
    delivery_number: int,
    speech_offset: int | None,
    sent_hour: float,
    text: str | None,
    **columns,
) -> dict:
    """Build a feed row sent ``sent_hour`` hours after ``START``."""
    return {
        "delivery_id": delivery_number,
        "speech_id": None if speech_offset is None else FIRST_ID + speech_offset,
        "sent_at": START + timedelta(hours=sent_hour),
        "spoken_at": START,
        "member_name": "ann",
        "political_party": "red",
        "parliamentary_period": "period 3",
        "cleaned_speech": text,
    } | columns


def write_feed(path: Path, deliveries: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(deliveries, FEED_SCHEMA), path)
    return str(path)


def write_tables(
    folder: Path, speeches=(), feed=(), stop_lines=STOP_WORD_LINES, parties=PARTIES
) -> str:
    """Write the four input tables to ``folder`` as Parquet files."""
    write_feed(folder / "speech_feed.parquet", list(feed))
    tables = {
        "speeches": pa.Table.from_pylist(list(speeches), SPEECHES_SCHEMA),
        "stop_words": pa.table({"word": pa.array(stop_lines, pa.string())}),
        "focus_parties": pa.table({"political_party": pa.array(parties, pa.string())}),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _generate_party_words(rng: random.Random, party: str) -> list[str]:
    stems = [rng.choice(SUBJECTS), party, "plain"]
    length = 3 + int(rng.expovariate(1 / 14))
    words = [
        f"{stem}{int(rng.expovariate(1 / 9))}" for stem in rng.choices(stems, k=length)
    ]
    return ["Chair", *words, "the", "of"]


def parliament(folder: Path) -> str:
    """Write a dataset with subject- and party-specific words, skew towards one member, and edge cases."""
    rng = random.Random(7)

    def sample_speaker() -> dict:
        member = 0 if rng.random() < 1 / 3 else rng.randrange(40)
        party = [*PARTIES, "tiny"][member % 5]
        return {"member_name": f"member {member}", "political_party": party}

    speeches = []
    for i in range(600):
        speaker = sample_speaker()
        shard_and_period = {
            "shard": i % 3 * 2,
            "parliamentary_period": f"period {i // 250}",
        }
        speeches.append(
            make_speech(
                i,
                _generate_party_words(rng, speaker["political_party"]),
                **speaker,
                **shard_and_period,
            )
        )
    speeches += [row | {"speech_id": row["speech_id"] + 1000} for row in speeches[:8]]
    speeches += [
        make_speech(2000 + n, words) for n, words in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    for n, (member, party) in enumerate(EDGE_CASE_SPEAKERS * 2):
        null_like_fields = {
            "parliamentary_period": None,
            "roles": [None, "annulled", "Null"][n % 3],
        }
        speaker = {"member_name": member, "political_party": party}
        speeches.append(
            make_speech(
                3000 + n,
                _generate_party_words(rng, "red"),
                shard=2,
                **speaker,
                **null_like_fields,
            )
        )
    # Shard 1 has no documents, shard 3 too few for a vocabulary, shard 9 too few for ten topics.
    speeches += [
        make_speech(4000, "the", shard=1),
        make_speech(4001, "farm1 ship1", shard=3),
    ]
    speeches += [
        make_speech(4010 + n, ["usual"] + [f"rare{n}"] * (n + 1), shard=9)
        for n in range(6)
    ]

    feed = []
    for i in range(150):
        speaker = sample_speaker()
        speech_offset = rng.choice([rng.randrange(600), 9000 + rng.randrange(70)])
        text = ",".join(_generate_party_words(rng, speaker["political_party"]))
        spoken_at = START + timedelta(hours=rng.randrange(72))
        sent_hour = rng.randrange(90)
        feed.append(
            make_delivery(
                i, speech_offset, sent_hour, text, spoken_at=spoken_at, **speaker
            )
        )
    feed += [
        make_delivery(200, None, 24, "farm1,farm2"),
        make_delivery(201, 9500, 24.001, None, member_name=None, political_party=None),
        make_delivery(202, 5, 95, "the", spoken_at=datetime(1989, 7, 3, 23, 59)),
        make_delivery(203, 9501, 1, "Ship1,,ship2,", spoken_at=None),
        make_delivery(204, 9502, 2, "first,wording"),
        make_delivery(205, 9502, 2, "second,wording"),
        make_delivery(206, 9503, 3, ""),
    ]
    feed += feed[::10]
    rng.shuffle(feed)
    return write_tables(folder, speeches, feed, parties=[*PARTIES, "absent"])


def empty(folder: Path) -> str:
    """Write empty input tables."""
    return write_tables(folder, stop_lines=[], parties=[])


def monotone(folder: Path) -> str:
    """Write a dataset in which all speeches have the same text, so every vocabulary is empty."""
    parties = ["red", "red", "blue"]
    speeches = [
        make_speech(n, "order please", political_party=parties[n % 3])
        for n in range(12)
    ]
    return write_tables(
        folder, speeches, [make_delivery(n, n, n, "order,please") for n in range(3)]
    )


def handful(folder: Path) -> str:
    """Write a small single-party dataset with fewer distinct vectors than topics or clusters."""
    texts = ["farm farm water"] * 2 + ["ship port"] * 2 + ["order please"] * 6
    speeches = [
        make_speech(n, text, member_name=f"member {n}") for n, text in enumerate(texts)
    ]
    return write_tables(folder, speeches, [make_delivery(1, 99, 0, "farm,ship,novel")])


TABLE_SETS = {build.__name__: build for build in (parliament, empty, monotone, handful)}
