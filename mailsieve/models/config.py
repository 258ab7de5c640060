"""Classifier configs: ``reg_params`` (classifier), ``vect_params`` (vectorizer) and
recorded ``metrics``, translated to Spark ML settings.

A config is one small JSON record, parsed on the driver. Settings are honoured
exactly or rejected with :class:`UnsupportedSetting`; none is silently ignored.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.text import TOKEN_PATTERN

# The classic word pattern (two or more word characters between boundaries).
DEFAULT_TOKEN_PATTERN = r"(?u)\b\w\w+\b"


class UnsupportedSetting(ValueError):
    """A config value that this engine cannot honour exactly."""


@dataclass
class VectorizerSettings:
    lowercase: bool = True
    pattern: str = TOKEN_PATTERN
    stop_words: list[str] | None = None
    ngram_range: tuple[int, int] = (1, 1)
    min_df: int | float = 10
    max_df: int | float = 1.0
    max_features: int | None = None
    vocabulary: list[str] | None = None
    binary: bool = False


@dataclass
class ClassifierSettings:
    C: float = 1.0
    penalty: str | None = "l2"
    l1_ratio: float | None = None
    class_weight: str | dict | None = None
    max_iter: int = 100
    tol: float = 1e-4
    fit_intercept: bool = True


@dataclass
class ModelConfig:
    config_id: int | None
    reg_params: dict = field(default_factory=dict)
    vect_params: dict = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)
    vectorizer: VectorizerSettings = field(default_factory=VectorizerSettings)
    classifier: ClassifierSettings = field(default_factory=ClassifierSettings)


def _is_count(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def translate_pattern(pattern: str) -> str:
    """A token pattern for Java regexes. The classic word pattern becomes explicit
    Unicode letter/digit/underscore classes; other patterns switch to Unicode
    character classes with ``(?U)``."""
    if pattern == DEFAULT_TOKEN_PATTERN:
        return TOKEN_PATTERN
    return pattern.replace("(?u)", "(?U)")


def vectorizer_settings(vect: dict) -> VectorizerSettings:
    fixed = {"analyzer": "word", "strip_accents": None, "input": "content", "encoding": "utf-8",
             "decode_error": "strict", "preprocessor": None, "tokenizer": None}
    for key, allowed in fixed.items():
        if key in vect and vect[key] != allowed:
            raise UnsupportedSetting(f"vect_params.{key}={vect[key]!r} is not supported")
    known = set(fixed) | {"lowercase", "token_pattern", "stop_words", "ngram_range", "min_df",
                          "max_df", "max_features", "vocabulary", "binary", "dtype"}
    unknown = sorted(set(vect) - known)
    if unknown:
        raise UnsupportedSetting(f"unknown vect_params {unknown}")
    stop = vect.get("stop_words")
    if stop is not None and not isinstance(stop, list):
        raise UnsupportedSetting(f"stop_words={stop!r}: only an explicit list is supported")
    low, high = vect.get("ngram_range", [1, 1])
    if not (1 <= low <= high):
        raise UnsupportedSetting(f"ngram_range={[low, high]}")
    settings = VectorizerSettings(
        lowercase=bool(vect.get("lowercase", True)),
        pattern=translate_pattern(vect.get("token_pattern") or DEFAULT_TOKEN_PATTERN),
        stop_words=list(stop) if stop else None,
        ngram_range=(int(low), int(high)),
        min_df=vect.get("min_df", 1), max_df=vect.get("max_df", 1.0),
        max_features=vect.get("max_features"),
        vocabulary=list(vect["vocabulary"]) if vect.get("vocabulary") is not None else None,
        binary=bool(vect.get("binary", False)))
    for name in ("min_df", "max_df"):
        value = getattr(settings, name)
        if _is_count(value):
            if value < 0:
                raise UnsupportedSetting(f"{name}={value}")
        elif isinstance(value, float):
            if not 0.0 <= value <= 1.0:
                raise UnsupportedSetting(f"{name}={value}: a share must lie in [0, 1]")
        else:
            raise UnsupportedSetting(f"{name}={value!r}")
    if settings.max_features is not None and (not _is_count(settings.max_features)
                                              or settings.max_features <= 0):
        raise UnsupportedSetting(f"max_features={settings.max_features!r}")
    return settings


def classifier_settings(reg: dict) -> ClassifierSettings:
    """Solvers that reach the same minimizer are alike; settings that only steer a solver's
    way there or its output are accepted with any value."""
    honoured = {"C", "penalty", "l1_ratio", "class_weight", "max_iter", "tol", "fit_intercept",
                "multi_class", "solver", "dual", "intercept_scaling"}
    unknown = sorted(set(reg) - honoured - {"random_state", "verbose", "warm_start", "n_jobs"})
    if unknown:
        raise UnsupportedSetting(f"unknown reg_params {unknown}")
    for key, allowed in {"dual": False, "intercept_scaling": 1}.items():
        if reg.get(key, allowed) != allowed:
            raise UnsupportedSetting(f"reg_params.{key}={reg[key]!r} is not supported")
    solver = reg.get("solver", "lbfgs")
    if solver == "liblinear" and reg.get("fit_intercept", True):
        raise UnsupportedSetting("solver='liblinear' penalizes the intercept, which is not supported")
    if solver not in ("lbfgs", "newton-cg", "newton-cholesky", "sag", "saga", "liblinear"):
        raise UnsupportedSetting(f"solver={solver!r} is not supported")
    penalty = reg.get("penalty", "l2")
    if penalty not in ("l2", "l1", "elasticnet", None):
        raise UnsupportedSetting(f"penalty={penalty!r} is not supported")
    l1_ratio = reg.get("l1_ratio")
    if penalty == "elasticnet" and (l1_ratio is None or not 0.0 <= float(l1_ratio) <= 1.0):
        raise UnsupportedSetting(f"elasticnet needs l1_ratio in [0, 1], got {l1_ratio!r}")
    weight = reg.get("class_weight")
    if weight is not None and weight != "balanced" and not isinstance(weight, dict):
        raise UnsupportedSetting(f"class_weight={weight!r}")
    if reg.get("multi_class", "auto") not in ("auto", "ovr"):
        raise UnsupportedSetting(f"multi_class={reg.get('multi_class')!r}")
    c = float(reg.get("C", 1.0))
    if c <= 0:
        raise UnsupportedSetting(f"C={c}")
    return ClassifierSettings(C=c, penalty=penalty,
                              l1_ratio=float(l1_ratio) if l1_ratio is not None else None,
                              class_weight=weight, max_iter=int(reg.get("max_iter", 100)),
                              tol=float(reg.get("tol", 1e-4)),
                              fit_intercept=bool(reg.get("fit_intercept", True)))


def parse_config(text: str, config_id: int | None = None) -> ModelConfig:
    doc = json.loads(text)
    reg, vect = doc.get("reg_params") or {}, doc.get("vect_params") or {}
    return ModelConfig(config_id=config_id, reg_params=reg, vect_params=vect,
                       metrics=doc.get("metrics") or {},
                       vectorizer=vectorizer_settings(vect), classifier=classifier_settings(reg))


def load_config(configs: DataFrame, config_id: int) -> ModelConfig:
    """Parse one config row of a ``model_configs`` table (raises when absent)."""
    row = configs.filter(F.col("config_id") == F.lit(config_id)).select("config").first()
    if row is None:
        raise KeyError(f"no config {config_id}")
    return parse_config(row["config"], config_id)
