"""Simple, unoptimised Python reference implementations used to verify the library's results."""

import csv
import io
import re
import struct
import zipfile
from collections import Counter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from starsift.functions.cleaning import clean_string
from tests.files import HEADER
from tests.support import records

VALID_RATINGS = ("1", "2", "3", "4", "5")


def apply_split_rules(text: str, rules) -> str:
    for first, second in rules:
        text = text.replace(first + second, f"{first} {second} ")
    return text


def tokens(text: str, rules=(), stop_words=()) -> list[str]:
    words = []
    for word in apply_split_rules(clean_string(text).lower(), rules).split():
        is_contraction = word in ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")
        words += [word[:3], word[3:]] if is_contraction else [word]
    return [word for word in words if word not in stop_words]


def join_words(words: list[str]) -> str:
    return "".join(f" {word}" for word in words)


def load_word_list(data_dir: str, name: str) -> set[str]:
    return {
        row["word"]
        for row in records(data_dir, "word_lists")
        if row["list_name"] == name
    }


def load_text_rules(data_dir: str) -> tuple[list, set]:
    rules = sorted(records(data_dir, "split_rules"), key=lambda rule: rule["rule_no"])
    base, additional, allowed = (
        load_word_list(data_dir, name) for name in ("base", "additional", "allowed")
    )
    return [(rule["word1"], rule["word2"]) for rule in rules], base | (
        additional - allowed
    )


def load_tokenized_reviews(data_dir: str) -> list[dict]:
    rules = load_text_rules(data_dir)
    return [
        {**review, "tokens": tokens(review["review_text"], *rules)}
        for review in sorted(
            records(data_dir, "reviews"), key=lambda review: review["review_id"]
        )
        if review["review_text"] is not None
    ]


def deduplicate_complete_rows(rows: list[dict]) -> list[dict]:
    first_by_key = {}
    for row in rows:
        first_by_key.setdefault(tuple(row[name] for name in HEADER), row)
    return [row for key, row in first_by_key.items() if None not in key]


def corpus(data_dir: str) -> list[dict]:
    return deduplicate_complete_rows(load_tokenized_reviews(data_dir))


def labelled(data_dir: str) -> list[dict]:
    return [review for review in corpus(data_dir) if review["rating"] in VALID_RATINGS]


def word_counts(reviews: list[dict]) -> Counter:
    return Counter(word for review in reviews for word in review["tokens"])


def vocabulary(reviews: list[dict]) -> dict[str, int]:
    words = [word for word, _ in word_counts(reviews).most_common()[:23412]]
    return {
        word: token_id for token_id, word in enumerate(["PAD", *words, "EOS", "UNK"])
    }


def sequence(words: list[str], vocab, length: int = 0) -> list:
    known_words = [word for word in words if word in vocab][:299] + ["EOS"]
    return [vocab[word] for word in known_words + ["PAD"] * (length - len(known_words))]


def class_weights(reviews: list[dict], mu: float = 0.5) -> dict[str, float]:
    counts = Counter(review["rating"] for review in reviews)
    return {
        rating: max(1.0, float(np.log(mu * len(reviews) / n)))
        for rating, n in counts.items()
    }


def load_model(model_dir: str) -> tuple[dict, dict]:
    embeddings = {
        row["word"]: row["embedding"] for row in records(model_dir, "model_vocab")
    }
    return embeddings, {
        row["tensor_name"]: np.reshape(row["weights"], (row["n_rows"], row["n_cols"]))
        for row in records(model_dir, "model_weights")
    }


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits) / np.exp(logits).sum(axis=-1, keepdims=True)


class SoftmaxLayer:
    """Softmax layer trained with Adam on dense features. The last row of ``weights`` is the bias."""

    def __init__(self, weights: np.ndarray, features, labels, row_weights):
        self.weights = weights
        self.m = 0
        self.v = 0
        self.t = 0
        self.features = np.column_stack([features, np.ones(len(features))])
        self.targets = np.eye(5)[labels]
        self.row_weights = np.array(row_weights)

    def judge(self, rows, weighted: bool = True) -> tuple[float, float]:
        """Return the mean cross-entropy loss and accuracy for the selected rows."""
        probs = softmax(self.features[rows] @ self.weights)
        targets = self.targets[rows]
        losses = (
            -np.log((probs * targets).sum(axis=1)) * self.row_weights[rows] ** weighted
        )
        return losses.mean(), (probs.argmax(axis=1) == targets.argmax(axis=1)).mean()

    def step(self, rows, rate: float) -> None:
        features = self.features[rows]
        errors = softmax(features @ self.weights) - self.targets[rows]
        g = features.T @ (self.row_weights[rows, None] * errors) / len(features)
        self.m, self.v, self.t = (
            0.9 * self.m + 0.1 * g,
            0.999 * self.v + 0.001 * g**2,
            self.t + 1,
        )
        rate *= np.sqrt(1 - 0.999**self.t) / (1 - 0.9**self.t)
        self.weights = self.weights - rate * self.m / (np.sqrt(self.v) + 1e-8)


def next_learning_rate(rate: float, val_losses: list[float]) -> float:
    plateaued = (
        len(val_losses) > 3
        and val_losses[-3] - val_losses[-1] <= 0.006 * val_losses[-1]
    )
    return rate * 0.75 if plateaued else rate


def predict_recurrent_probs(
    vectors: np.ndarray, weights: dict, masks: dict | None = None
) -> np.ndarray:
    """Return class probabilities for embeddings of shape (batch, timestep, feature).

    ``masks`` maps each layer and direction to its input and recurrent dropout masks.
    """

    def run_lstm(name: str, steps: list[np.ndarray]) -> list[np.ndarray]:
        kernel, recurrent, bias = (
            weights[f"{name}_{p}"] for p in ("kernel", "recurrent", "bias")
        )
        cell = 0
        outputs = [np.zeros((len(vectors), len(recurrent)))]
        input_mask, recurrent_mask = masks[name] if masks else (1, 1)
        for step in steps:
            gates = (
                (step * input_mask) @ kernel
                + (outputs[-1] * recurrent_mask) @ recurrent
                + bias
            )
            i, f, c, o = np.split(gates, 4, axis=1)
            i, f, o = (np.clip(0.2 * gate + 0.5, 0, 1) for gate in (i, f, o))
            cell = f * cell + i * np.tanh(c)
            outputs.append(o * np.tanh(cell))
        return outputs[1:]

    steps = list(np.swapaxes(vectors, 0, 1))
    for layer in ("lstm1", "lstm2"):
        forward = run_lstm(f"{layer}_forward", steps)
        backward = run_lstm(f"{layer}_backward", steps[::-1])[::-1]
        steps = [np.hstack(pair) for pair in zip(forward, backward)]
    final_hidden = np.hstack([forward[-1], backward[0]])
    return softmax(final_hidden @ weights["dense_kernel"] + weights["dense_bias"])


def compute_recurrent_scores(data_dir: str, model_dir: str | None = None) -> list[dict]:
    embeddings, weights = load_model(model_dir or data_dir)
    reviews = load_tokenized_reviews(data_dir)
    vectors = np.array(
        [sequence(review["tokens"], embeddings, 300) for review in reviews]
    )
    return [
        {**review, "probs": probs.tolist(), "predicted": int(probs.argmax()) + 1}
        for review, probs in zip(reviews, predict_recurrent_probs(vectors, weights))
    ]


def parse_sheets(content: bytes | None) -> dict[int, list[tuple[int, dict[str, str]]]]:
    """Return the stored rows of each readable sheet, keyed by sheet number."""

    def get_text(node, tag: str) -> str:
        return "".join(
            part.data for t in node.getElementsByTagName(tag) for part in t.childNodes
        )

    def get_cell_value(cell) -> str:
        if cell.getAttribute("t") == "s":
            return shared_strings[int(get_text(cell, "v"))]
        return get_text(cell, "v") or get_text(cell, "t")

    def read_elements(name: str, tag: str) -> list:
        return minidom.parseString(archive.read(name)).getElementsByTagName(tag)

    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive, shared_strings, sheets = zipfile.ZipFile(io.BytesIO(content)), [], {}
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
        ]
    for sheet_no in re.findall(
        r"xl/worksheets/sheet(\d+)\.xml", " ".join(archive.namelist())
    ):
        try:
            rows = read_elements(f"xl/worksheets/sheet{sheet_no}.xml", "row")
        except ExpatError:
            continue
        sheets[int(sheet_no)] = []
        for row in rows:
            cells = {
                c.getAttribute("r").rstrip("0123456789"): get_cell_value(c)
                for c in row.childNodes
            }
            non_empty_cells = {column: text for column, text in cells.items() if text}
            sheets[int(sheet_no)].append((int(row.getAttribute("r")), non_empty_cells))
    return sheets


def select_named_columns(
    rows: list[tuple[int, dict[str, str]]], names=HEADER
) -> list[tuple]:
    named_rows = [
        (row_no, {rows[0][1].get(column): v for column, v in cells.items()})
        for row_no, cells in rows[1:]
    ]
    return [
        (row_no, *(cells.get(name) for name in names))
        for row_no, cells in named_rows
        if cells
    ]


def ingested(data_dir: str) -> list[tuple]:
    return [
        (upload["workbook_id"], *row)
        for upload in sorted(
            records(data_dir, "workbooks"), key=lambda u: u["workbook_id"]
        )
        for row in select_named_columns(parse_sheets(upload["content"]).get(1, []))
    ]


def load_csv_rows(data_dir: str) -> list[tuple[str, str, list[list[str]]]]:
    parsed_files = []
    for file in sorted(
        records(data_dir, "list_files"), key=lambda file: file["file_name"]
    ):
        lines = re.split("\r\n|\r|\n", file["content"].decode("utf-8-sig"))
        rows = list(csv.reader(line for line in lines if line.strip(" ")))[1:]
        parsed_files.append((file["file_name"], file["kind"], rows))
    return parsed_files


def rules_from_files(data_dir: str) -> tuple[list, set]:
    lines = [(kind, row) for _, kind, rows in load_csv_rows(data_dir) for row in rows]
    rules = [
        row for kind, row in lines if kind == "split" and len(row) == 2 and all(row)
    ]
    additional = {row[0] for kind, row in lines if kind == "additional"}
    allowed = {row[0] for kind, row in lines if kind == "allowed"}
    return rules, load_word_list(data_dir, "base") | (additional - allowed)


def load_workbook_corpus(data_dir: str) -> list[dict]:
    rules, stop_words = rules_from_files(data_dir)
    rows = [
        dict(zip(("workbook_id", "row_no", *HEADER), row)) for row in ingested(data_dir)
    ]
    return [
        {**row, "tokens": tokens(row["review_text"], rules, stop_words)}
        for row in deduplicate_complete_rows(rows)
    ]


def parse_vector_records(content: bytes | None) -> list[tuple[str, list[float]]] | None:
    """Parse a binary vector file into (word, vector) records, or return None if it is corrupt."""
    stream = io.BytesIO(content or b"")
    parsed_records = []
    header = re.fullmatch(rb"(\d+) (\d+)\n", stream.readline())
    if not header:
        return None
    vector_struct = struct.Struct(f"<{int(header[2])}f")
    try:
        for _ in range(int(header[1])):
            word = b"".join(iter(lambda: stream.read(1) or b" ", b" "))
            vector = list(vector_struct.unpack(stream.read(vector_struct.size)))
            parsed_records.append((word.decode().lstrip("\n"), vector))
    except (UnicodeDecodeError, struct.error):
        return None
    return parsed_records
