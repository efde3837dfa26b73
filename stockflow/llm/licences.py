"""Find licence notices in texts by comparing their word pairs with known templates.

Templates are whole licence texts, the headers that files carry and the short
phrases that name a licence. A passage matches one when the Dice coefficient of
their sets of neighbouring word pairs is high: twice the shared pairs over the
sum of both sizes. Passages are all runs of as many words as the template has,
across line breaks, and each line and the whole text, which may be longer or
shorter. A template that shares too few pairs with the whole text can't match
any passage of it, which rules out most before any passage is compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.session import load_table, ship_package

# What notices call a licence, by SPDX name; names without a version stand for notices that give none.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPLv3", "AGPL-3.0"],
    "Apache": ["Apache License", "Apache Software License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache Software License 2.0", "Apache 2.0", "Apache License v2.0"],
    "BSD": ["BSD License", "BSD-style License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GNU GPLv2", "GPLv2", "GPL v2", "GPL-2.0", "GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GNU GPLv3", "GPLv3", "GPL v3", "GPL-3.0", "GPL version 3"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3", "LGPL-3.0"],
    "MIT": ["MIT License"],
    "MPL": ["Mozilla Public License", "MPL"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
BEFORE_NAMES = ["under", "under the", "under a", "under an", "terms of the"]

# Creative Commons licences differ in few words of long texts, but each text gives its own name.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

_GNU_TERMS = (
    "{it} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
    " as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_WARRANTY = (
    " {it} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details."
)
_GNU_COPY = " You should have received a copy of the GNU {kind} Public License along with this program. If not, see <https://www.gnu.org/licenses/>."
_GNU = [
    ("AGPL-3.0", "Affero General", "3"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
]

# Other notices and headers.
NOTICES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the'
        " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable"
        ' law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES'
        " OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and"
        " limitations under the License."
    ],
    "BSD": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright to this work.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "under CC0",
        "CC0 1.0 Universal",
    ],
    "MIT": ["licensed under MIT", "released under MIT", "distributed under MIT", "available under MIT", "MIT licensed"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
    "all-rights-reserved": ["All rights reserved."],
}


def licence_templates() -> dict[str, list[str]]:
    """Wordings by licence: whole texts, headers, phrases that name it and SPDX tags."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for name, titles in NAMES.items():
        found.setdefault(name, []).extend(f"{before} {title}" for before in BEFORE_NAMES for title in titles)
    for short, long in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {long} {version}"]
    for name, kind, version in _GNU:
        for it in ("This program", "This library"):
            for text in (_GNU_TERMS, _GNU_TERMS + _GNU_WARRANTY, _GNU_TERMS + _GNU_WARRANTY + _GNU_COPY):
                found[name].append(text.format(it=it, kind=kind, version=version))
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        found.setdefault(path.stem, []).append(path.read_text("utf-8"))
    for name, texts in found.items():
        if name != "all-rights-reserved":
            texts.append(f"SPDX-License-Identifier: {name}")
    return found


# Lower-case words and numbers; everything else separates them.
_WORD = re.compile(r"[^\W_]+")


def plain(text: str) -> str:
    """Lower case and one spelling of "license"."""
    return text.lower().replace("licence", "license")


def distinct_in_windows(at: np.ndarray, before: np.ndarray, window: int, windows: int) -> np.ndarray:
    """How many different values each window holds, from places ``at`` and where each value stood ``before`` (or -1)."""
    # A value counts where it comes first: in windows that begin after its last place and reach this one.
    first = np.maximum(np.maximum(before + 1, at - window + 1), 0)
    change = np.bincount(first, minlength=windows + window + 1) - np.bincount(at + 1, minlength=windows + window + 1)
    return np.cumsum(change)[:windows]


class LicenceMatcher:
    """Compares word pairs with those of templates (name: wordings) of at least two words each."""

    def __init__(self, templates: dict[str, list[str]], least_dice: float):
        texts = [(name, _WORD.findall(plain(text))) for name in sorted(templates) for text in templates[name]]
        self.names = [name for name, _ in texts]
        self.words = [len(words) for _, words in texts]
        self.pairs = [set(zip(words, words[1:])) for _, words in texts]
        self.sizes = np.array([len(pairs) for pairs in self.pairs])
        self.least_dice = least_dice
        # Dice 2s/(a+b) with s <= b needs this many shared pairs s of the template's a.
        self.fewest = np.ceil(self.sizes * least_dice / (2 - least_dice) - 1e-9)
        owners: dict[tuple[str, str], list[int]] = {}
        for number, pairs in enumerate(self.pairs):
            for pair in pairs:
                owners.setdefault(pair, []).append(number)
        self.owners = {pair: np.array(numbers) for pair, numbers in owners.items()}
        self.known = set(owners)

    def notices(self, text: str) -> Iterator[tuple[int, str, float]]:
        """Yield the line where it begins, licence and dice of each notice in ``text``."""
        text = plain(text)
        words = _WORD.findall(text)
        shared = self.known.intersection(zip(words, words[1:]))
        if not shared:
            return
        counts = np.bincount(np.concatenate([self.owners[pair] for pair in shared]), minlength=len(self.names))
        likely = np.flatnonzero(counts >= self.fewest)
        if not len(likely):
            return
        line_words = [len(_WORD.findall(line)) for line in text.split("\n")]
        line_of = np.repeat(np.arange(len(line_words)), line_words)
        passages = np.concatenate(list(self._passages(words, line_words, line_of, likely)))
        # Of passages that overlap, the one that says most stays: many shared pairs and few others.
        order = np.lexsort((passages[:, 1], passages[:, 3], -passages[:, 0]))
        taken, found = bytearray(len(words)), []
        for _, start, stop, number, dice in passages[order].tolist():
            start, stop = int(start), int(stop)
            if taken.find(1, start, stop) < 0:
                taken[start:stop] = b"\1" * (stop - start)
                found.append((start, self.names[int(number)], dice))
        for start, name, dice in sorted(found):
            yield int(line_of[start]) + 1, name, dice

    def _passages(self, words: list[str], line_words: list[int], line_of: np.ndarray, likely: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of weight, first word, end, template and dice for all passages that match."""
        codes: dict[tuple[str, str], int] = {}
        pairs = np.array([codes.setdefault(pair, len(codes)) for pair in zip(words, words[1:])])
        order = np.argsort(pairs, kind="stable")
        before = np.full(len(pairs), -1)
        again = pairs[order[1:]] == pairs[order[:-1]]
        before[order[1:][again]] = order[:-1][again]
        everywhere, ends = np.arange(len(pairs)), np.cumsum(line_words)
        yield np.zeros((0, 5))
        for number in likely.tolist():
            own = np.zeros(len(codes), bool)
            own[[codes[pair] for pair in self.pairs[number] if pair in codes]] = True
            at = np.flatnonzero(own[pairs])
            window = min(self.words[number] - 1, len(pairs))
            windows = len(pairs) - window + 1
            same = distinct_in_windows(at, before[at], window, windows)
            dice = 2 * same / (self.sizes[number] + distinct_in_windows(everywhere, before, window, windows))
            start = np.flatnonzero(dice >= self.least_dice)
            same, dice = same[start], dice[start]
            yield np.stack([same * dice, start, start + window + 1, np.full(len(start), number), dice], 1)
            full = np.flatnonzero(np.bincount(line_of[at], minlength=len(line_words)) >= self.fewest[number])
            for start, stop in [(0, len(words)), *((int(ends[i]) - line_words[i], int(ends[i])) for i in full)]:
                inside = np.unique(pairs[start : stop - 1])
                same = int(own[inside].sum())
                dice = 2 * same / (self.sizes[number] + len(inside))
                if dice >= self.least_dice:
                    yield np.array([[same * dice, start, stop, number, dice]])


def find_licences(
    docs: DataFrame,
    templates: dict[str, list[str]] | None = None,
    least_dice: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """A row for each passage that reads like a licence template: the id column, line, licence and dice.

    ``line`` is where the passage begins, from 1; it may go on over others. Of
    passages that overlap, the one with most in common with its template is
    given, ties going to the first name. Texts that are NULL, empty or hold no
    notice give no row; repeated rows and rows with a NULL id are searched like
    any other. Other columns are ignored. ``templates`` (name: wordings) need
    at least two words each.
    """
    ship_package(docs.sparkSession)
    matcher = LicenceMatcher(templates or licence_templates(), least_dice)
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("line", T.IntegerType()),
            T.StructField("licence", T.StringType()),
            T.StructField("dice", T.DoubleType()),
        ]
    )

    def search(batches):
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch[1]):
                for notice in matcher.notices(text.as_py() or ""):
                    rows.append(row)
                    found.append(notice)
            if rows:
                columns = zip(zip(*found, strict=True), (pa.int32(), pa.string(), pa.float64()), strict=True)
                ids = batch[0].take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, *[pa.array(c, t) for c, t in columns]], schema.fieldNames())

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(search, schema)


def licences_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """All licence notices in all documents."""
    return find_licences(load_table(spark, root, "documents"))
