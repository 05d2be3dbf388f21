"""Slow, pure-Python reference implementation of the workbook queries, used to verify the Spark results."""

import io
import math
import re
import statistics
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import combinations
from xml.etree import ElementTree

import pyarrow.parquet as pq

from scoreloom.functions.names import SENSITIVE_TERMS


def parse_customer_id(text):
    match = re.fullmatch(r"([+-]?[0-9]+)(\.0)?", (text or "").strip(" "))
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def has_word(name: str, word: str) -> bool:
    return f" {word} " in f" {re.sub('[^a-z0-9]', ' ', name)} "


@dataclass
class Sheet:
    """A parsed worksheet.

    ``cells`` maps (row, column) to (kind, text); ``rows`` maps a data row number to its cells by column name.
    """

    file: dict
    no: int
    title: str
    cells: dict
    config: list

    def __post_init__(self):
        self.columns = {
            col: text.strip().lower()
            for (row, col), (_, text) in self.cells.items()
            if row == 1
        }
        self.names = list(self.columns.values())
        self.rows = defaultdict(dict)
        for (row, col), cell in self.cells.items():
            if row > 1:
                self.rows[row][self.columns[col]] = cell
        keys = {
            sheet: column for setting, sheet, column in self.config if setting == "key"
        }
        detected = [
            n
            for n in self.names
            if "客户编号" in n
            or "客户号" in n
            or has_word(n, "cusno")
            or has_word(n, "ci")
        ]
        candidates = [
            ("sheet_config", keys.get(self.title)),
            ("file_config", keys.get("")),
            ("detected", (detected or [None])[0]),
        ]
        self.method, key_column = next(
            (candidate for candidate in candidates if candidate[1]), ("none", None)
        )
        self.key = key_column if key_column in self.names else None
        self.roles = {name: self.role(name) for name in self.names}

    def text(self, row: int, name: str):
        return self.rows[row].get(name, (None, None))[1]

    def id(self, row: int):
        return parse_customer_id(self.text(row, self.key))

    def kind(self, name: str) -> str:
        kinds = {cells[name][0] for cells in self.rows.values() if name in cells}
        return "empty" if not kinds else "mixed" if len(kinds) > 1 else kinds.pop()

    def is_forced(self, name: str) -> bool:
        return any(
            setting == "category" and column == name
            for setting, _, column in self.config
        )

    def role(self, name: str) -> str:
        if name == self.key:
            return "key"
        if self.is_forced(name) or self.kind(name) in ("text", "mixed"):
            return "dimension"
        return "ignored" if self.kind(name) == "date" else "measure"

    def having(self, role: str) -> list[str]:
        return [name for name in self.names if self.roles[name] == role]

    def findings(self):
        for name in self.names:
            words = name.replace("_", " ")
            is_exempt = (
                "客户编号" in name
                or "客戶編號" in name
                or (name == self.key and self.method.endswith("config"))
            )
            if not is_exempt and not any(
                has_word(words, word)
                for word in ("cusno", "ci", "customer id", "client id")
            ):
                yield from (
                    (name, kind)
                    for kind, terms in SENSITIVE_TERMS.items()
                    if any(t in words for t in terms)
                )


def _parse_cell(element, shared_strings):
    cell_type = element.get("t")
    value = element.findtext("{*}v")
    if cell_type == "inlineStr":
        return "text", "".join(element.itertext())
    if value is None or cell_type == "e":
        return None, None
    if cell_type:
        return {
            "s": lambda: ("text", shared_strings[int(value)]),
            "b": lambda: ("boolean", str(value == "1").lower()),
        }.get(cell_type, lambda: ("text", value))()
    # In the supplied workbooks, styles 1 and 2 are the date formats.
    if element.get("s") in ("1", "2"):
        return "date", str(date(1899, 12, 30) + timedelta(float(value)))
    return "number", value


def _parse_workbook(file_bytes: bytes):
    archive = zipfile.ZipFile(io.BytesIO(file_bytes))
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet"):
        cells = {}
        rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
        for element in parts["xl/" + targets[rel_id]].iterfind(".//{*}c"):
            kind, text = _parse_cell(element, shared_strings)
            if text:
                cells[int(element.get("r")[1:]), ord(element.get("r")[0]) - 64] = (
                    kind,
                    text,
                )
        yield sheet.get("name"), cells


def load_files(data_dir: str) -> list[dict]:
    """Load all uploads ordered by file ID, adding ``prefix``, ``sheets`` (None if unreadable) and ``status``."""
    config_rows = sorted(
        pq.read_table(f"{data_dir}/source_config.parquet").to_pylist(),
        key=lambda row: row["line_no"],
    )
    files = sorted(
        pq.read_table(f"{data_dir}/upload_files.parquet").to_pylist(),
        key=lambda file: file["file_id"],
    )
    for file in files:
        config = [
            (
                row["setting"],
                (row["sheet_name"] or "").strip(),
                row["column_name"].strip().lower(),
            )
            for row in config_rows
            if (row["file_name"] or "").strip() == file["file_name"]
            and (row["column_name"] or "").strip()
        ]
        file["prefix"] = re.sub(r"\W", "_", file["file_name"].replace(".xlsx", ""))
        try:
            file["sheets"] = [
                Sheet(file, sheet_no, *parsed, config)
                for sheet_no, parsed in enumerate(
                    _parse_workbook(file["file_bytes"]), 1
                )
            ]
        except (zipfile.BadZipFile, ElementTree.ParseError):
            file["sheets"] = None
        if file["folder"] not in ("train", "predict") or not file["file_name"].endswith(
            ".xlsx"
        ):
            file["status"] = "ignored"
        elif file["sheets"] is None:
            file["status"] = "unreadable"
        elif any(list(sheet.findings()) for sheet in file["sheets"]):
            file["status"] = "sensitive"
        else:
            file["status"] = (
                "keyless"
                if any(s.names and not s.key for s in file["sheets"])
                else "accepted"
            )
    return files


def select_sheets(files, **filters) -> list[Sheet]:
    return [
        s
        for f in files
        if all(f[key] == value for key, value in filters.items())
        for s in f["sheets"] or []
    ]


def group_by_source(sheets) -> dict[str, list[Sheet]]:
    sheets_by_source = defaultdict(list)
    for sheet in sheets:
        sheets_by_source[sheet.file["file_name"]].append(sheet)
    return sheets_by_source


def _select_categories(sheets) -> dict[str, set]:
    vocabulary = {}
    for name in {name for sheet in sheets for name in sheet.having("dimension")}:
        counts = Counter(
            s.text(row, name)
            for s in sheets
            if name in s.having("dimension")
            for row in s.rows
        )
        del counts[None]
        vocabulary[name], cumulative_count = set(), 0
        for value in sorted(counts, key=lambda value: (-counts[value], value))[:50]:
            if 100 * cumulative_count <= 95 * counts.total():
                vocabulary[name].add(value)
            cumulative_count += counts[value]
    return vocabulary


def _build_source_features(
    sheets, vocabulary, include_measure_totals: bool
) -> dict[int, dict]:
    prefix = sheets[0].file["prefix"]
    features_by_customer = {}
    encoded_pairs = set()
    for sheet in sheets:
        for row in sorted(row for row in sheet.rows if sheet.id(row) is not None):
            features = features_by_customer.setdefault(
                sheet.id(row), defaultdict(float)
            )
            amounts = {
                name: float(
                    {"true": 1, "false": 0, None: 0}.get(
                        sheet.text(row, name), sheet.text(row, name)
                    )
                )
                for name in sheet.having("measure")
            }
            for measure in amounts if include_measure_totals else ():
                features[f"{prefix}_{measure}"] += amounts[measure]
            for name in sheet.having("dimension"):
                value = (
                    sheet.text(row, name)
                    if sheet.text(row, name) in vocabulary.get(name, ())
                    else "other"
                )
                for measure, amount in amounts.items():
                    features[f"{prefix}_{measure}_{name}_{value}"] += amount
                if (sheet.id(row), name) not in encoded_pairs:
                    encoded_pairs.add((sheet.id(row), name))
                    features[f"{prefix}_{name}_{value}"] = 1.0
    for customer_id, features in features_by_customer.items():
        features.update(
            {
                f"{prefix}_{name}_Unknown": 1.0
                for name in vocabulary
                if (customer_id, name) not in encoded_pairs
            }
        )
    return features_by_customer


def build_wide_feature_rows(train_sheets, sheets) -> list[tuple]:
    """Return non-zero ``(id, feature, value)`` rows for ``sheets``, using features fitted on ``train_sheets``."""
    features_by_customer = defaultdict(dict)
    sheets_by_source = group_by_source(sheets)
    for source, train_group in group_by_source(train_sheets).items():
        prefix, vocabulary = train_group[0].file["prefix"], _select_categories(
            train_group
        )
        feature_names = {
            name
            for features in _build_source_features(
                train_group, vocabulary, not vocabulary
            ).values()
            for name in features
        }
        for sheet in train_group:
            for name in sheet.having("dimension"):
                base_names = [
                    f"{prefix}_{name}",
                    *(
                        f"{prefix}_{measure}_{name}"
                        for measure in sheet.having("measure")
                    ),
                ]
                feature_names |= {
                    f"{base}_{value}"
                    for base in base_names
                    for value in vocabulary[name] | {"other"}
                }
        if source in sheets_by_source:
            for customer_id, features in _build_source_features(
                sheets_by_source[source], vocabulary, not vocabulary
            ).items():
                features_by_customer[customer_id] |= {
                    name: features[name] for name in feature_names
                }
    rows = []
    for customer_id, features in features_by_customer.items():
        values = list(features.values())
        features |= {
            "total_sum": sum(values),
            "total_mean": statistics.fmean(values),
            "total_max": max(values),
        }
        features |= {
            "total_min": min(values),
            "total_std": statistics.stdev(values) if len(values) > 1 else 0,
        }
        rows += [
            (customer_id, name, value) for name, value in features.items() if value
        ]
    return rows


def _dimension_score(values) -> float:
    cardinality = len(set(values) - {None})
    non_null_count = sum(value is not None for value in values)
    return (
        math.log(cardinality) * non_null_count / len(values)
        if 1 < cardinality <= 0.9 * len(values)
        else 0
    )


def _measure_score(values) -> float:
    numbers = [float(value) for value in values if value is not None]
    if len(numbers) < 0.1 * len(values) or len(set(numbers)) < 2:
        return 0
    abs_mean = abs(statistics.fmean(numbers))
    coeff_of_variation = statistics.stdev(numbers) / abs_mean if abs_mean else 0
    return (
        0.4
        * len(numbers)
        / len(values)
        * (1 - abs(coeff_of_variation - 0.5) if coeff_of_variation <= 1 else 0.5)
        + 0.02 * min(math.log10(abs_mean + 1), 15)
        + 0.03 * min(math.log10(max(numbers) - min(numbers) + 1), 10)
    )


def _select_best_columns(sheets) -> tuple[list[list[str]], dict[str, list]]:
    """Return a source's top-scoring dimensions and measures, and the text values of every non-key column."""
    names = {name for sheet in sheets for name in sheet.names} - {
        sheet.key for sheet in sheets
    }
    values = {
        name: [sheet.text(row, name) for sheet in sheets for row in sheet.rows]
        for name in names
    }
    kinds = {
        name: {c[name][0] for sheet in sheets for c in sheet.rows.values() if name in c}
        for name in names
    }
    dimension_scores = {
        n: _dimension_score(values[n])
        for n in names
        if sheets[0].is_forced(n) or "text" in kinds[n]
    }
    measure_scores = {
        n: _measure_score(values[n])
        for n in names - dimension_scores.keys()
        if kinds[n] <= {"number"}
    }
    return [
        sorted((n for n in s if s[n] > 0), key=lambda n: (-s[n], n))[:3]
        for s in (dimension_scores, measure_scores)
    ], values


def build_column_summary_rows(sheets) -> list[tuple]:
    result = []
    for source, source_sheets in group_by_source(sheets).items():
        (dimensions, measures), values = _select_best_columns(source_sheets)
        for rank, name in enumerate(dimensions, 1):
            counts = Counter(filter(None, values[name]))
            top_values = sorted(counts, key=lambda text: (-counts[text], text))[:10]
            top_counts = [counts[text] for text in top_values]
            result.append(
                (
                    source,
                    name,
                    "dimension",
                    rank,
                    counts.total(),
                    *[None] * 7,
                    top_values,
                    top_counts,
                )
            )
        for rank, name in enumerate(measures, 1):
            numbers = [float(text) for text in values[name] if text]
            quantiles = (
                min(numbers),
                *statistics.quantiles(numbers, method="inclusive"),
                max(numbers),
            )
            moments = statistics.fmean(numbers), statistics.stdev(numbers)
            result.append(
                (
                    source,
                    name,
                    "measure",
                    rank,
                    len(numbers),
                    *moments,
                    *quantiles,
                    [],
                    [],
                )
            )
    return result


def build_cross_tab_rows(sheets) -> list[tuple]:
    result = []
    for source, source_sheets in group_by_source(sheets).items():
        best_columns, values = _select_best_columns(source_sheets)
        table_specs = [
            (*pair, measure)
            for pair in combinations(best_columns[0], 2)
            for measure in best_columns[1]
        ]
        for table_no, fields in enumerate(table_specs, 1):
            totals = defaultdict(float)
            for row, col, amount in zip(*(values[name] for name in fields)):
                totals[row or "nan", col or "nan"] += float(amount or 0)
            rows, cols = sorted({row for row, _ in totals})[:20], {
                col for _, col in totals
            }
            result += [
                (source, table_no, *fields, row, col, totals[row, col])
                for row in rows
                for col in cols
            ]
    return result
