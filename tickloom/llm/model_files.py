"""Save and load fitted models, so that a model can be trained once and applied to later crawls.

A model is stored as a JSON string in a single-row Parquet table, on any file system that Spark can access. Nothing is
pickled, so loading a model never executes code from the file.
"""

import base64
import io
import json
from dataclasses import is_dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tickloom.llm.crf import Crf
from tickloom.llm.decision_list import Rule, Threshold
from tickloom.llm.language import LanguageModel
from tickloom.llm.licenses import LicenseModel
from tickloom.llm.pii import PiiModel
from tickloom.llm.toxicity import ToxicityModel
from tickloom.sources.files import write_if_absent

Model = list[Rule] | LanguageModel | LicenseModel | PiiModel | ToxicityModel | None

_TYPES = {
    cls.__name__: cls
    for cls in (
        Rule,
        Threshold,
        LanguageModel,
        LicenseModel,
        PiiModel,
        ToxicityModel,
        Crf,
    )
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically save a model returned by any ``fit_*`` function in this package. ``path`` must not already exist."""
    if not write_if_absent(
        spark.createDataFrame(
            pa.table({"model": [json.dumps(_encoded(model))]})
        ).coalesce(1),
        path,
    ):
        raise FileExistsError(f"{path} exists; a stored model is never replaced")


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. It produces exactly the same results as the original."""
    return _decoded(json.loads(spark.read.parquet(path).first()["model"]))


def _encoded(value: object) -> object:
    """Convert to JSON-compatible data. Anything but a list or scalar becomes a single-key object naming its type."""
    if is_dataclass(value):
        return {type(value).__name__: _encoded(vars(value))}
    if isinstance(value, np.ndarray):
        np.save(buffer := io.BytesIO(), value, allow_pickle=False)
        return {"array": base64.b64encode(buffer.getvalue()).decode()}
    if isinstance(value, dict):
        return {"dict": {key: _encoded(item) for key, item in value.items()}}
    if isinstance(value, tuple):
        return {"tuple": _encoded(list(value))}
    return list(map(_encoded, value)) if isinstance(value, list) else value


def _decoded(value: object) -> object:
    if not isinstance(value, dict):
        return list(map(_decoded, value)) if isinstance(value, list) else value
    ((type_name, payload),) = value.items()
    if type_name == "array":
        return np.load(io.BytesIO(base64.b64decode(payload)), allow_pickle=False)
    if type_name == "dict":
        return {key: _decoded(item) for key, item in payload.items()}
    if type_name == "tuple":
        return tuple(_decoded(payload))
    if type_name not in _TYPES:
        raise ValueError(f"{type_name} is no part of a model")
    return _TYPES[type_name](**_decoded(payload))
