"""Small versions of every input table, populated with edge-case rows.

All reviews, malformed text and corrupt files here are synthetic test data.
"""

import datetime
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests import files

NAN, INF = float("nan"), float("inf")
INT = pa.int32()
LONG = pa.int64()
TEXT = pa.string()
DOUBLE = pa.float64()
BYTES = pa.binary()
TIME = pa.timestamp("us", "UTC")
FLOATS = pa.list_(pa.float32())
WIDTH, UNITS = 3, 2

COLUMNS = {
    "reviews": {
        "review_id": LONG,
        **dict.fromkeys(files.HEADER, TEXT),
        "loaded_at": TIME,
    },
    "workbooks": {
        "workbook_id": LONG,
        "file_name": TEXT,
        "uploaded_at": TIME,
        "content": BYTES,
    },
    "word_lists": {"list_name": TEXT, "word": TEXT},
    "split_rules": {"rule_no": LONG, "word1": TEXT, "word2": TEXT},
    "list_files": {"file_name": TEXT, "kind": TEXT, "content": BYTES},
    "word_vectors": {"word": TEXT, "vector": FLOATS},
    "vector_files": {"file_id": LONG, "file_name": TEXT, "content": BYTES},
    "model_vocab": {"token_id": LONG, "word": TEXT, "embedding": FLOATS},
    "model_weights": {
        "tensor_name": TEXT,
        "n_rows": INT,
        "n_cols": INT,
        "weights": FLOATS,
    },
    "training_runs": {
        "run_id": LONG,
        "base_lr": DOUBLE,
        "lookback_epochs": INT,
        "spike_epochs": pa.list_(INT),
        **dict.fromkeys(
            ("spike_multiple", "decay_threshold", "decay_multiple"), DOUBLE
        ),
        "loss_type": TEXT,
    },
    "epoch_logs": {
        "run_id": LONG,
        "epoch": INT,
        "logged_at": TIME,
        **dict.fromkeys(("loss", "acc", "val_loss", "val_acc"), DOUBLE),
        "elapsed_us": LONG,
    },
    "run_scores": {
        "run_id": LONG,
        "review_id": LONG,
        "rating": INT,
        "probs": FLOATS,
        "scored_at": TIME,
    },
}

WORDS = "pool view bed spa gym room staff quiet noisy clean dirty pad eos unk running skies".split()
TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "12345",
    "the and not",
    "The room wasn't good, but the cityview was GREAT!",
    "what's up? What's up! we can't; Can't; won't; i'm; I'm; we've, they're, he'd, she'll",
    "'superb' paid 5k for 2km, 5kk; an e-mail, e.g. this; the u.s. team on 9/11 we; raj kindly",
    "gonna gonna Wanna wannabe cannot CANNOT gimme,lemme;gotta xgonna gonna7",
    "cityscapes towelrackhook lalalala minifridge poolgonna city\0view sundecks",
    "café_bar! naïve İstanbul ΟΔΟΣ straße 漢字 🙂 e\u0301 x² ½ Ⅷ ٣ 007 7 12 3.5 _hid a_b no\xa0break",
    "a  b   c, b g . u s  u s e g e g j  k a;b<c=d>e ^+-:",
    "poolview bedbed spagym roomstaffroom poolgymx",
    "PAD EOS UNK pad eos unk ${x} \\ $1 'quoted' \"double\"",
    "𠀀 𠀀𠀁 " + "𐐀" * 15 + " " + "𐐀" * 16 + " a🙂b 𝟕 𐄇",
    "z" * 5000,
    "pool " * 298,
    "view " * 299,
    "bed spa " * 150,
    "gym unheard room " * 200,
]
RATING_CELLS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "5",
    "5",
    "5",
    "4",
    None,
    " 5",
    "4.5",
    "NaN",
    "",
    "٣",
]
DATE_CELLS = [
    "44562",
    " 1e3\t",
    "-.5",
    "5.",
    "+INF",
    "-nan",
    "1d",
    "0x1p3",
    "1_0",
    "4,5",
    "",
    "٣",
]


def at(hours: float) -> datetime.datetime:
    start = datetime.datetime(2022, 1, 31, 20, tzinfo=datetime.timezone.utc)
    return start + datetime.timedelta(hours=hours)


def reviews() -> list[tuple]:
    rng = random.Random(1)
    rows = [("H1", "Can't fault it", text, "5", "44562") for text in TEXTS]
    for i in range(90):
        hotel = rng.choice(["H1", "H2", "h2", "H2 ", "", None])
        title = rng.choice(
            ["Fine", "ΟΔΟΣ 5k", "", "It's e.g. ok", "Fine", "Fine", None]
        )
        text = " ".join(
            rng.choices(WORDS + ["the", "not", "good"], k=rng.randrange(1, 12))
        )
        rating = RATING_CELLS[i % len(RATING_CELLS)]
        rows.append((hotel, title, text, rating, DATE_CELLS[i % len(DATE_CELLS)]))
    rows += [("H3", "Copy", "quiet pool, clean bed", "4", "1")] * 70
    rows += [(None,) * 5] * 2 + [("",) * 5] * 2 + [("H4", None, "noisy", "1", "1")] * 2
    rows += [("H5", "a:1", "b", "2", "1"), ("H5", "a", "1:b", "2", "1")]
    ids = [-7, 0, 2**40, 2**62, *range(1, len(rows) - 3)]
    rng.shuffle(ids)
    timestamped_rows = [
        (review_id, *row, at(rng.randrange(1500))) for review_id, row in zip(ids, rows)
    ]
    return [*timestamped_rows, (9000, "H6", "Alone", "the", "3", "1", at(9000))]


def workbooks() -> list[tuple]:
    rng = random.Random(2)

    def generate_rows(count: int) -> list[tuple]:
        texts = [
            " ".join(rng.choices(WORDS + ["cityview", "NA"], k=6)) for _ in range(count)
        ]
        return [
            ("H1", "Title", text, rng.choice(RATING_CELLS), "44562") for text in texts
        ]

    valid_workbook = files.build_workbook(*generate_rows(40))
    reordered_workbook = files.build_workbook(
        *[row[::-1] for row in generate_rows(5)], header=files.HEADER[::-1]
    )
    two_sheets = {
        1: files.build_inline_rows_xml([files.HEADER, *generate_rows(3)]),
        2: files.build_inline_rows_xml([("trip_type", "rating"), ("work", "3")]),
    }
    return [
        (1, "a.xlsx", at(0), valid_workbook),
        (2, "a.xlsx", at(50), files.build_workbook(*generate_rows(2))),
        (3, "a.xlsx", at(90), valid_workbook[:-30]),
        (4, "b.xlsx", at(10), reordered_workbook),
        (5, "b.xlsx", at(80), files.build_workbook()),
        (6, "c.xlsx", at(40), files.build_xlsx_archive(two_sheets)),
        (7, "c.xlsx", at(40), files.build_workbook(*generate_rows(4))),
        (8, "C.xlsx", at(5), valid_workbook),
        (9, "d.xlsx", at(20), None),
        (10, "e.xlsx", at(30), b"not an archive"),
        (11, "f.xlsx", at(60), files.build_xlsx_archive({2: two_sheets[2]})),
        (
            12,
            "g.xlsx",
            at(70),
            files.build_xlsx_archive({1: two_sheets[1] + "<row>", 2: two_sheets[2]}),
        ),
        (
            13,
            "h.xlsx",
            at(75),
            files.build_workbook(("x", "y"), header=("Rating", "review_text")),
        ),
        (14, "i.xlsx", at(85), files.build_xlsx_archive({1: ""})),
        (2**62, "a.xlsx", at(1), files.build_workbook(*generate_rows(6))),
        (
            -1,
            "j.xlsx",
            at(2),
            files.build_workbook(*generate_rows(6), (None,) * 5, (" ",)),
        ),
    ]


def word_lists() -> list[tuple]:
    words_by_list = {
        "base": [
            "the",
            "and",
            "not",
            "but",
            "was",
            "we",
            "can",
            "the",
            "was",
            "being",
            None,
        ],
        "additional": [
            "good",
            "quiet",
            "na",
            "Pool",
            " bed",
            "crème",
            "it's",
            "a\\b",
            "",
            None,
        ],
        "allowed": ["not", "quiet", "Good", None],
        "numbers": ["7", "12", "½", None],
        "Base": ["view"],
    }
    return [(name, word) for name, words in words_by_list.items() for word in words]


def split_rules() -> list[tuple]:
    pairs = (
        "city view, city scape, city scapes, towel rackhook, rack hook, la la, mini fridge, "
        "mini fridge, sun decks, sun deck, pool gonna, never seen, la la, al al"
    )
    rules = [(10 * i - 20, *pair.split()) for i, pair in enumerate(pairs.split(", "))]
    return rules[::-1]


def list_files() -> list[tuple]:
    words_csv = "\ufeff \nColumn1\rnull\r\nNA\n\n007\n  \n"
    words_csv += '"a, b",c\n"6"" x"\n gym\nspa\nbed\nspa\n,x\n\t'
    rules_csv = 'Word1,Word2\r\n"city","view"\r\nlonely\r\nhalf,\r\n"",x\r\na,b,c\r\nview ,ro\r\nA,b'
    return [
        ("words.csv", "additional", words_csv.encode()),
        ("allowed.csv", "allowed", b"Column1\nbed\nthe\n"),
        ("bare.csv", "allowed", "\ufeffColumn1".encode()),
        ("empty.csv", "numbers", b""),
        ("numbers.csv", "numbers", b"Column1\r1\rroom"),
        ("b.csv", "split", rules_csv.encode()),
        ("Z.csv", "split", b"Word1,Word2\nrun,ning\nrun,ning\n"),
    ]


def word_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    words = [
        *WORDS[:8],
        "Noisy",
        "NOISY",
        "ſkies",
        "sKies",
        "PAD",
        "EOS",
        "UNK",
        "two words",
    ]
    return [(word, rng.normal(size=300).tolist()) for word in words]


def vector_files() -> list[tuple]:
    rng = np.random.default_rng(4)
    spaces, line_feeds = (
        np.frombuffer(byte * 1200, "<f4").tolist() for byte in (b" ", b"\n")
    )

    def generate_vectors(*words: str, dim: int = 300) -> list[tuple]:
        return [(word, rng.normal(size=dim).tolist()) for word in words]

    valid_file = files.build_vector_file(
        [("bed", spaces), ("spa", line_feeds), *generate_vectors("pool", "é", "pool")]
    )
    contents = [
        files.build_vector_file(generate_vectors("gym", "staff"))[:-2],
        files.build_vector_file(generate_vectors("pool", "room", dim=50)),
        valid_file + b"ignored",
        files.build_vector_file(
            generate_vectors("pool", "Gym", "EOS", "view", dim=301), line_end=b""
        ),
        None,
        b"",
        b"0 300\n",
        b"vectors\n",
        b"1  300\n",
        b"99999999999 300\nx ",
        files.build_vector_file(generate_vectors("room", "ab")).replace(
            b"\nab ", b"\n\xff\xfe "
        ),
    ]
    return [
        (file_id, f"{file_id}.bin", content) for file_id, content in enumerate(contents)
    ]


def model_vocab() -> list[tuple]:
    rng = np.random.default_rng(5)
    token_ids = {"PAD": 7, "EOS": 3, "UNK": 2**33}
    token_ids |= {"pool": 0, "view": -2, "bed": 2**35, "spa": 5, "pad": 9}
    return [
        (token_id, word, rng.normal(size=WIDTH).tolist())
        for word, token_id in token_ids.items()
    ]


def model_weights() -> list[tuple]:
    rng = np.random.default_rng(6)
    shapes = {"linear_kernel": (WIDTH, 5), "dense_kernel": (2 * UNITS, 5)}
    shapes |= dict.fromkeys(("linear_bias", "dense_bias"), (1, 5))
    for layer, n_inputs in ((1, WIDTH), (2, 2 * UNITS)):
        for direction in ("forward", "backward"):
            for weight_type, n_rows in (
                ("kernel", n_inputs),
                ("recurrent", UNITS),
                ("bias", 1),
            ):
                shapes[f"lstm{layer}_{direction}_{weight_type}"] = (n_rows, 4 * UNITS)
    return [
        (name, *shape, rng.normal(size=shape).ravel().tolist())
        for name, shape in shapes.items()
    ]


def training_runs() -> list[tuple]:
    return [
        (1, 0.001, 3, [2, 7], None, None, 0.75, None),
        (2, 0.01, 1, [], 2.0, 0.0, None, "loss"),
        (3, 0.1, 2, [9, 4, 4, None, 99], 3.0, 0.01, 0.9, "LOSS"),
        (2**40, 0.5, 2**31 - 1, None, None, None, None, "val_loss"),
        (6, 0.5, 3, None, None, None, None, None),
    ]


def epoch_logs() -> list[tuple]:
    rng = random.Random(7)
    loss_curve = [1.0, 0.8, 0.7, 0.6, 0.6, 0.6, 0.5, 0.4]
    rows = [
        (1, e, at(e), loss, 0.5, loss, None, 2**31 - 4 + e)
        for e, loss in enumerate(loss_curve)
    ]
    for run_id in (2, 3, 4, 2**40):
        for hour, epoch in enumerate([*range(14), 5, 6, 16, 17, 9]):
            loss, val_loss = rng.choices([0.5, 0.5, 0.4, 0.9, -0.1, None, NAN], k=2)
            rows.append(
                (run_id, epoch, at(hour), loss, 1e300, val_loss, rng.random(), None)
            )
    rows.append((5, 2**31 - 1, at(3), INF, -1e300, NAN, NAN, -(2**31) - 1))
    return rows + rows[::5]


def run_scores() -> list[tuple]:
    rng = random.Random(8)
    invalid_probs = [
        None,
        [],
        [0.2, 0.8],
        [0.1] * 5 + [0.5],
        [0.1, None, 0.9, 0, 0],
        [1, NAN, NAN, 0, 0],
    ]
    rows = [(1, i, 3, probs, at(i)) for i, probs in enumerate(invalid_probs)]
    rows += [
        (2, i, rating, [0.2] * 5, at(i))
        for i, rating in enumerate([None, 0, 6, 2, 2, 1])
    ]
    rows += [
        (3, 1, 5, [0, 0, 1, 0, 0], at(4)),
        (3, 99999, 4, [0, 0, 0, 1, 0], at(3.99)),
    ]
    for i in range(150):
        probs = [rng.choice([0, 0.1, 0.25, 0.5]) for _ in range(5)]
        rows.append(
            (4, i, rng.choice([1, 3, 4, *[5] * 12]), probs, at(rng.randrange(60)))
        )
    return rows + rows[::3]


def write(output_dir: Path, **overrides: list[tuple] | None) -> str:
    """Write all tables as Parquet. An override replaces a table's rows, or skips the table if None."""
    output_dir.mkdir(exist_ok=True)
    for name in COLUMNS:
        rows = overrides[name] if name in overrides else globals()[name]()
        if rows is not None:
            pq.write_table(_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def add_file(data_dir: str, name: str, rows: list[tuple]) -> None:
    """Append rows as a new Parquet file in a table stored as a directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        _table(name, rows), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def _table(name: str, rows: list[tuple]) -> pa.Table:
    columns = COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
