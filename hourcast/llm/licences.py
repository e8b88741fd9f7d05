"""Find the licence that paragraphs of documents name or quote.

A logistic regression over single words and word pairs sorts paragraphs into licence
families or none.  It learns from the notices below, whole and in part, and from
ordinary paragraphs of the documents.  Its probabilities are calibrated: on paragraphs that it
hasn't learned from, the least probability is found above which a family may be named.  A
named family is confirmed by comparing the paragraph with each of the family's notices:
either the notice is in the paragraph, whatever else stands there, or the paragraph is a
piece of the notice.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.sources.storage import write_table

# Notices by which texts name their licence, and the paragraphs of the licences that are quoted whole.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "By exercising the Licensed Rights, You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see https://www.gnu.org/licenses/.",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
        "This library is licensed under the GNU Lesser General Public License.",
    ],
    "isc": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "reserved": ["All rights reserved.", "Copyright (c) 2024 the authors. All rights reserved."],
}
FAMILIES = [*sorted(NOTICES), "none"]
CONFIRMED = 0.5


def with_terms(df: DataFrame) -> DataFrame:
    """``df`` with the words of ``text`` in ``words``, and in ``terms`` also the pairs of neighbouring words."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    n = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", F.lit(1), n), F.slice("words", F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b))
    return df.withColumn("words", words).withColumn("terms", F.concat("words", pairs))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (line number from 0) and text of every line with a word; null texts have none."""
    lines = F.posexplode(F.split("text", "\n")).alias("paragraph", "text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), lines).where(F.col("text").rlike(r"[\p{L}\p{N}]"))


def notice_table(spark: SparkSession) -> DataFrame:
    """family and text of each notice."""
    rows = [F.struct(F.lit(k).alias("family"), F.lit(x).alias("text")) for k, own in NOTICES.items() for x in own]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _pairs(terms: Column) -> Column:
    """The distinct word pairs among ``terms``; the single word, if there is no pair."""
    pairs = F.filter(terms, lambda x: x.contains(" "))
    return F.array_distinct(F.when(F.size(pairs) > 0, pairs).otherwise(terms))


def _overlap(own: Column, notices: Column) -> Column:
    """The largest share of word pairs that the shorter of the paragraph and a notice has in common with the other."""
    return F.array_max(F.transform(notices, lambda x: F.size(F.array_intersect(own, x)) / F.least(F.size(own), F.size(x))))


def _known_pairs(spark: SparkSession) -> DataFrame:
    """family and, in ``known``, the word pairs of each of its notices."""
    return with_terms(notice_table(spark)).groupBy("family").agg(F.collect_list(_pairs(F.col("terms"))).alias("known"))


def _ordinary(spark: SparkSession, lines: DataFrame, sample: int) -> DataFrame:
    """``sample`` paragraphs and as many that use the words of licences, without those that resemble a notice.

    A hash of the row chooses them, so the same rows in other files give the same sample.
    """
    close = F.lower("text").rlike("licen[cs]e|copyright|rights reserved|redistribut|warrant")
    counts = {r["close"]: r["count"] for r in lines.groupBy(close.alias("close")).count().collect()}
    # A share a fifth larger than needed leaves enough rows, and little to sort.
    most, rest = (min(1.0, 1.2 * sample / counts.get(x, 1)) for x in (True, False))
    draw = F.pmod(F.xxhash64("doc_id", "paragraph", "text"), F.lit(1 << 40)) / (1 << 40)
    drawn = lines.where(draw < F.when(close, most).otherwise(rest)).select("text", close.alias("close"), draw.alias("draw"))
    drawn = write_table(drawn, "licence_sample")
    parts = [drawn.where(F.col("close") == x).orderBy("draw", "text").limit(sample).select("text") for x in (False, True)]
    every = _known_pairs(spark).agg(F.flatten(F.collect_list("known")).alias("known"))  # one row
    compared = with_terms(parts[1]).withColumn("known", every.scalar())
    compared = compared.where(_overlap(_pairs(F.col("terms")), F.col("known")) < CONFIRMED)
    return parts[0].unionByName(compared.select("text"))


def _examples(spark: SparkSession, ordinary: DataFrame, sample: int) -> DataFrame:
    """Labelled paragraphs: the notices, whole, in pieces and amid ordinary words, and ordinary text."""
    words = F.split("text", " ")
    parts = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 4, F.lit(0))),
        lambda i: F.array_join(F.slice(words, i + 1, F.lit(12)), " "),
    )
    notices = notice_table(spark).select("family", F.explode(F.concat(F.array("text"), parts)).alias("text"))
    none = _ordinary(spark, paragraphs(ordinary), sample)
    # Each ordinary paragraph lends its first words to one notice, before it or behind it.
    rows = F.array(*(F.struct(F.lit(k).alias("family"), F.lit(x).alias("text")) for k, own in NOTICES.items() for x in own))
    chosen = F.element_at(rows, (F.pmod(F.xxhash64("text"), F.size(rows)) + 1).cast("int"))
    some = F.array_join(F.slice(words, F.lit(1), F.lit(12)), " ")
    amid = F.when(F.pmod(F.hash("text"), F.lit(2)) == 0, F.concat_ws(" ", some, chosen["text"])).otherwise(F.concat_ws(" ", chosen["text"], some))
    notices = notices.unionByName(none.select(chosen["family"].alias("family"), amid.alias("text")))
    named = notices.withColumn("label", F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("double") - 1)
    none = none.withColumn("label", F.lit(float(len(FAMILIES) - 1)))
    return with_terms(named.select("text", "label").unionByName(none))


class LicenceModel:
    """The fitted regression, its vocabulary and the least probability for naming a family."""

    def __init__(self, pipeline: PipelineModel, threshold: float):
        self.pipeline, self.threshold = pipeline, threshold

    @property
    def vocabulary(self) -> list[str]:
        return next(x for x in self.pipeline.stages if isinstance(x, CountVectorizerModel)).vocabulary


def fit_licences(spark: SparkSession, docs: DataFrame, sample: int = 2000) -> LicenceModel:
    """Learn from the notices and ordinary paragraphs; a quarter of all is kept for calibration.

    ``sample`` bounds the ordinary paragraphs: so many without, and so many with words that licences use.
    """
    examples = write_table(_examples(spark, docs, sample), "licence_examples")  # read in every step of the regression
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    notices_only = with_terms(notice_table(spark))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(notices_only)
    regression = LogisticRegression(regParam=1e-3, maxIter=60, family="multinomial")
    fitted = regression.fit(vocabulary.transform(examples.where(~held_out | (F.size("terms") < 12))))
    pipeline = PipelineModel([vocabulary, fitted])
    ordinary = pipeline.transform(examples.where(held_out & (F.col("label") == len(FAMILIES) - 1)))
    named = F.array_max(F.slice(vector_to_array("probability"), 1, len(FAMILIES) - 1))
    highest = ordinary.agg(F.max(named)).first()[0] or 0.0
    return LicenceModel(pipeline, min(0.9, max(0.5, highest)))


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """doc_id, paragraph, family, probability, overlap and text of every paragraph that carries a licence notice.

    ``docs`` has doc_id and text.  A family is named if its probability exceeds the calibrated
    threshold and the paragraph and one of the family's notices share at least half of the word pairs of the shorter
    one (``overlap``); a paragraph that is likely a licence but isn't confirmed gets the family "unknown".  Null and
    empty texts have no paragraph; rows that repeat a doc_id are each searched, and an empty table gives none.
    """
    spark = docs.sparkSession
    scored = model.pipeline.transform(with_terms(paragraphs(docs)))
    # The explode is a border: a filter moved below it would compute the probabilities a second time.
    scored = scored.select("doc_id", "paragraph", "text", "terms", F.explode(F.array(vector_to_array("probability"))).alias("chances"))
    named = F.slice("chances", 1, len(FAMILIES) - 1)
    scored = scored.withColumn("probability", F.array_max(named)).where(F.col("probability") > model.threshold)
    scored = scored.withColumn("family", F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position(named, F.col("probability")).cast("int")))
    return (
        scored.join(F.broadcast(_known_pairs(spark)), "family")  # one row for each family above
        .withColumn("overlap", _overlap(_pairs(F.col("terms")), F.col("known")))
        .withColumn("family", F.when(F.col("overlap") >= CONFIRMED, F.col("family")).otherwise("unknown"))
        .select("doc_id", "paragraph", "family", "probability", "overlap", "text")
    )
