"""File and column naming rules. The regex patterns behave the same in Python and Spark."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

# Header terms that suggest PII, by category, in English and Simplified and Traditional Chinese.
SENSITIVE_TERMS = {
    "name": (
        "customer name",
        "client name",
        "客户名称",
        "客戶名稱",
        "客户姓名",
        "客戶姓名",
        "客户号",
        "客戶號",
    ),
    "identity": (
        "id card",
        "identity card",
        "identification number",
        "id number",
        "身份证",
        "身份證",
        "身分证",
        "身分證",
    ),
    "phone": ("mobile", "phone", "手机号", "手機號", "电话", "電話"),
    "address": ("address", "地址", "住址"),
    "account": (
        "account",
        "账号",
        "帳號",
        "账户",
        "帳戶",
        "賬號",
        "賬戶",
        "帐号",
        "帐户",
    ),
}

# Customer key column names. Latin terms match only as whole words, so 'ci' does not match 'city'.
KEY_PATTERN = r"客户编号|客户号|(?<![a-z0-9])(?:cusno|ci)(?![a-z0-9])"

# Key-like column names that are exempt from PII detection.
EXEMPT_PATTERN = (
    r"客户编号|客戶編號|(?<![a-z0-9])(?:cusno|ci|customer id|client id)(?![a-z0-9])"
)

WORKBOOK_SUFFIX = ".xlsx"


def column_name(header: str) -> str:
    """Normalize a header to the column name used for all matching."""
    return header.strip().lower()


def detect_key(columns: Iterable[str]) -> str | None:
    """Return the first column whose name matches the customer key pattern, if any."""
    return next(
        (column for column in columns if re.search(KEY_PATTERN, column_name(column))),
        None,
    )


def sensitive_classes(header: str) -> list[str]:
    """Return the PII categories that a header matches."""
    normalized = column_name(header).replace("_", " ")
    if re.search(EXEMPT_PATTERN, normalized):
        return []
    return [
        category
        for category, terms in SENSITIVE_TERMS.items()
        if any(term in normalized for term in terms)
    ]


def source_prefix(file_name: str) -> str:
    """Return a SQL expression that derives the feature name prefix from a workbook's file name."""
    return rf"regexp_replace(replace({file_name}, '{WORKBOOK_SUFFIX}'), r'[^\p{{L}}\p{{N}}_]', '_')"


def make_unique(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate names after the first occurrence: ``a``, ``a__2``, ``a__3``."""
    seen, result = set(), []
    for name in names:
        candidate, suffix = name, 1
        while candidate in seen:
            suffix += 1
            candidate = f"{name}__{suffix}"
        seen.add(candidate)
        result.append(candidate)
    return result


def sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Make column names safe for any format or SQL tool: word characters only, and case-insensitively unique.

    Every colliding name gets a numeric suffix, so none can accidentally resolve to the wrong column.
    """
    cleaned = [re.sub(r"\W", "_", name) for name in names]
    counts = Counter(map(_fold_case, cleaned))
    seen = Counter()
    suffixed = []
    for name in cleaned:
        seen[_fold_case(name)] += 1
        suffixed.append(
            name
            if counts[_fold_case(name)] == 1
            else f"{name}__{seen[_fold_case(name)]}"
        )
    return suffixed if len(counts) == len(cleaned) else sanitize_column_names(suffixed)


def _fold_case(name: str) -> str:
    return name.upper().lower()
