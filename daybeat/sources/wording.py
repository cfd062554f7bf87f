"""Load digest templates and chart labels from a JSON localization file.

Every key is optional::

    {
      "audience": "audience digest template", "activity": "activity digest template",
      "date_format": "dd.MM.yyyy", "missing": "-",
      "phrases": {"News feed": "Лента новостей"}
    }

``phrases`` are replaced wherever they occur in digest text or chart labels. Matching is
case-sensitive, and the longest match takes precedence.
"""

from __future__ import annotations

import json
import re
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from daybeat.operators import charts, digests

PLACEHOLDER_PATTERN = r"\{\w+\}"


def read_wording(
    spark: SparkSession, path: str
) -> tuple[digests.DigestTemplates, charts.Legends]:
    """Read a localization file from any file system that Spark supports."""
    config = json.loads(spark.read.text(path, wholetext=True).first().value)
    phrases = config.pop("phrases", {})
    if unknown_keys := config.keys() - {
        field.name for field in fields(digests.DigestTemplates)
    }:
        raise ValueError(f"{path} has unknown keys: {', '.join(sorted(unknown_keys))}")
    phrase_patterns = map(re.escape, sorted(phrases, key=len, reverse=True))
    pattern = re.compile("|".join([PLACEHOLDER_PATTERN, *phrase_patterns]))

    def translate(text: str) -> str:
        return pattern.sub(lambda match: phrases.get(match[0], match[0]), text)

    def translate_legend(legend: charts.Legend) -> charts.Legend:
        names = {series: translate(label) for series, label in legend.names.items()}
        return charts.Legend(names, translate(legend.default))

    templates = digests.DigestTemplates(**config)
    texts = {
        name: translate(getattr(templates, name))
        for name in ("audience", "activity", "missing")
    }
    legends = {
        panel: translate_legend(legend)
        for panel, legend in vars(charts.ENGLISH_LEGENDS).items()
    }
    return replace(templates, **texts), charts.Legends(**legends)
