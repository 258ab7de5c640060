"""Training, publishing and scoring jobs for the spam classifier."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.times import micro_name
from mailsieve.models import registry
from mailsieve.models import train as T
from mailsieve.models.backtest import backtest
from mailsieve.models.boosting import TREES, fit_trees
from mailsieve.models.config import ClassifierSettings, ModelConfig, VectorizerSettings, load_config
from mailsieve.models.term_weights import fit_term_weights
from mailsieve.operators import corpus as C
from mailsieve.operators import evaluation as E
from mailsieve.operators import ranking as R
from mailsieve.operators.labeling import label_by_state
from mailsieve.operators.logs import mailbox_events
from mailsieve.session import prepare_session, run_folder
from mailsieve.sources.files import append_event_log, read_written, write_table
from mailsieve.sources.tables import read_table

# Settings of the coefficient queries: converge tightly to the unique minimizer.
EXACT_FIT = dict(max_iter=1000, tol=1e-10)


def split_documents(spark: SparkSession, root: str) -> DataFrame:
    """Distinct corpus rows as documents with ``y`` and the chronological ``split``."""
    prepare_session(spark)
    rows = C.distinct_rows(read_table(spark, root, "spam_corpus"))
    split = R.chronological_split(rows.select("email_id", "received_timestamp"))
    return T.documents(rows).join(split.select("email_id", "split"), "email_id")


def train_logistic(spark: SparkSession, root: str, C: float = 1.0, class_weight: str | None = None) -> DataFrame:
    """L2 logistic regression on term counts of the chronological train split:
    one coefficient per vocabulary term plus the intercept (null term)."""
    train = split_documents(spark, root).filter(F.col("split") == "train")
    return fit_term_weights(train, VectorizerSettings(min_df=10), ClassifierSettings(C=C, class_weight=class_weight, **EXACT_FIT))


def train_logistic_balanced(spark: SparkSession, root: str, C: float = 1.0) -> DataFrame:
    """As :func:`train_logistic` with each row weighted n / (2 * n_class)."""
    return train_logistic(spark, root, C, "balanced")


def _undersampled_train(docs: DataFrame, seed: int = 0) -> DataFrame:
    train = docs.filter(F.col("split") == "train")
    kept = R.undersample(train.select("email_id", "y"), "y", seed)
    return train.join(kept.select("email_id"), "email_id", "left_semi")


def _validation_scores(model, docs: DataFrame, name: str) -> DataFrame:
    rows = docs.filter(F.col("split") == "validation")
    scored = T.spam_probability(model, rows)
    return scored.select(F.lit(name).alias("model"), "email_id", "y", "spam_probability",
                         "predicted_class")


def train_boosted_trees(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Boosted trees of 100 and 200 rounds on the undersampled train split's term
    counts; one row per validation row and model. One 200-round fit serves both:
    the 100-round model is its first 100 trees."""
    docs = split_documents(spark, root).cache()
    train = _undersampled_train(docs, seed).cache()
    features = T.fit_features(train, VectorizerSettings(min_df=10))
    model = T.fit_boosted_trees(train, features, rounds=200)
    train.unpersist()
    longest = _validation_scores(model, docs, "boosted_trees_200")
    valid = docs.filter(F.col("split") == "validation")
    prefix = T.boosted_prefix_probability(model, 100, valid).select(
        F.lit("boosted_trees_100").alias("model"), "email_id", "y", "spam_probability",
        "predicted_class")
    return prefix.unionByName(longest)


def train_second_order_trees(spark: SparkSession, root: str, rounds: int = 100, output: str | None = None) -> DataFrame:
    """Boosted trees with second-order leaf weights on the term counts of the train split.

    One row for each node. They are also the stored model: :func:`mailsieve.models.boosting.classify`
    scores mail with the table at ``output``.
    """
    train = split_documents(spark, root).filter(F.col("split") == "train")
    path = output or f"{run_folder(spark, 'second_order_trees')}/trees"
    write_table(fit_trees(train, VectorizerSettings(min_df=10), rounds), path)
    return read_written(spark, path, TREES)


def train_mlp(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """One-hidden-layer (100) network with early stopping on a 10% holdout,
    trained on the undersampled train split; validation rows scored."""
    docs = split_documents(spark, root).cache()
    train = _undersampled_train(docs, seed).cache()
    features = T.fit_features(train, VectorizerSettings(min_df=10))
    model = T.fit_mlp(train, features, seed=seed)
    train.unpersist()
    return _validation_scores(model, docs, "mlp")


def train_linear_svm(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Linear SVM with calibrated probabilities on the undersampled train split, under the
    vocabulary of the whole train split; ``email_id, y, spam_probability`` per validation row."""
    docs = split_documents(spark, root).cache()
    train = _undersampled_train(docs, seed).cache()
    features = T.fit_features(docs.filter(F.col("split") == "train"), VectorizerSettings(min_df=10))
    model = T.fit_linear_svm(train, features, seed=seed)
    train.unpersist()
    return _validation_scores(model, docs, "linear_svm").select("email_id", "y", "spam_probability")


def _metadata(corpus: DataFrame) -> DataFrame:
    return C.training_metadata(corpus)


def publish(spark: SparkSession, train_rows: DataFrame, config: ModelConfig, registry_root: str,
            version: str | None = None) -> tuple[str, object]:
    """Train on ``train_rows`` (corpus columns) under ``config`` and store the model
    with its metadata; returns ``(version, model)``."""
    docs = T.documents(train_rows)
    model = T.train_from_config(docs, config)
    version = version or registry.free_version(spark, registry_root)
    registry.save_model(model, _metadata(train_rows), registry_root, version, config.config_id,
                        {"reg_params": config.reg_params, "vect_params": config.vect_params})
    return version, model


def train_model_from_config(spark: SparkSession, root: str, config_id: int = 1,
                            registry_root: str | None = None) -> DataFrame:
    """Train on all corpus rows under a stored config and publish the model.

    Returns one row per label with its count, the corpus time range, the config
    and the model version.
    """
    prepare_session(spark)
    corpus = read_table(spark, root, "spam_corpus")
    config = load_config(read_table(spark, root, "model_configs"), config_id)
    reg_root = registry_root or f"{run_folder(spark, 'models')}"
    version, _ = publish(spark, corpus, config, reg_root)
    meta = registry.list_versions(spark, reg_root).filter(F.col("version") == version)
    return (meta.select(F.explode("value_counts").alias("label", "n_rows"), "earliest_email",
                        "latest_email", "config_id", F.col("version").alias("model_version")))


def request_bodies(requests: DataFrame) -> DataFrame:
    """``request_id, requested_at, body``: email.body of each classify request; a
    null, missing or unparseable body is empty text, a non-string its JSON text."""
    parsed = F.from_json("request", "email STRUCT<body: STRING>")
    return requests.select("request_id", "requested_at",
                           F.coalesce(parsed["email"]["body"], F.lit("")).alias("body"))


def prediction_rows(scored: DataFrame) -> DataFrame:
    """Prediction records of scored requests."""
    return scored.select("request_id", "predicted_class", "spam_probability",
                         F.lit("model_prediction").alias("event"),
                         micro_name(F.col("requested_at")).alias("name"))


def log_predictions(scored: DataFrame, log_path: str) -> None:
    """Append one JSON line per prediction: name, event, label, timestamp."""
    append_event_log(scored.select(micro_name(F.col("requested_at")).alias("name"),
                                   F.lit("model_prediction").alias("event"),
                                   F.col("predicted_class").alias("label"),
                                   F.col("requested_at").alias("timestamp")), log_path)


def classify_requests_batch(spark: SparkSession, root: str, registry_root: str | None = None,
                            version: str | None = None, log_path: str | None = None) -> DataFrame:
    """Classify every request with a stored model (latest by default) and log it.

    Without a registry, config 1 is trained on the corpus and published first.
    """
    prepare_session(spark)
    if registry_root is None:
        registry_root = run_folder(spark, "models")
        publish(spark, read_table(spark, root, "spam_corpus"),
                load_config(read_table(spark, root, "model_configs"), 1), registry_root)
    model = registry.load_model(spark, registry_root, version)
    requests = request_bodies(read_table(spark, root, "classify_requests"))
    out = log_path or f"{run_folder(spark, 'prediction_log')}/lines"
    scored_path = f"{out}_scored"
    write_table(T.spam_probability(model, requests)
                .select("request_id", "requested_at", "predicted_class", "spam_probability"),
                scored_path)
    scored = spark.read.parquet(scored_path)
    log_predictions(scored, out)
    return prediction_rows(scored)


def classify_with_saved_model(spark: SparkSession, root: str, config_id: int = 1,
                              registry_root: str | None = None) -> DataFrame:
    """Train config ``config_id`` on the train split, save it, load it back by
    version and score the test split."""
    docs = split_documents(spark, root).cache()
    train = docs.filter(F.col("split") == "train")
    config = load_config(read_table(spark, root, "model_configs"), config_id)
    model = T.train_from_config(train, config)
    reg_root = registry_root or run_folder(spark, "models")
    version = registry.free_version(spark, reg_root)
    registry.save_model(model, _metadata(train.select("label", "received_timestamp")), reg_root,
                        version, config_id)
    loaded = registry.load_model(spark, reg_root, version)
    scored = T.spam_probability(loaded, docs.filter(F.col("split") == "test"))
    return scored.select("email_id", "y", "spam_probability", "predicted_class")


def retrain_on_labelled_mail(spark: SparkSession, root: str, config_id: int = 1,
                             registry_root: str | None = None) -> DataFrame:
    """Retrain on the historic corpus plus state-labelled stored mail, publish a
    new version and score the classify requests with it."""
    prepare_session(spark)
    emails = read_table(spark, root, "mail_store")
    events = mailbox_events(read_table(spark, root, "mailbox_log"))
    cols = ["email_id", "received_timestamp", "email_object", "label"]
    union = (read_table(spark, root, "spam_corpus").select(*cols)
             .unionByName(label_by_state(emails, events).select(*cols)))
    train_path = f"{run_folder(spark, 'retrain')}/training_rows"
    write_table(union, train_path)
    training = spark.read.parquet(train_path)
    config = load_config(read_table(spark, root, "model_configs"), config_id)
    reg_root = registry_root or run_folder(spark, "models")
    version, model = publish(spark, training, config, reg_root)
    n_train = training.count()
    requests = request_bodies(read_table(spark, root, "classify_requests"))
    scored = T.spam_probability(registry.load_model(spark, reg_root, version), requests)
    return scored.select("request_id", "spam_probability", "predicted_class",
                         F.lit(n_train).cast("bigint").alias("n_train"))


def export_chosen_config(spark: SparkSession, root: str, config_id: int = 1,
                         output: str | None = None) -> DataFrame:
    """Train the chosen config on the train split, measure it on the test split and
    record the settings with the test metrics as a config record (JSON)."""
    docs = split_documents(spark, root).cache()
    config = load_config(read_table(spark, root, "model_configs"), config_id)
    model = T.train_from_config(docs.filter(F.col("split") == "train"), config)
    test = docs.filter(F.col("split") == "test")
    scored = T.spam_probability(model, test).select("y", F.col("spam_probability").alias("score"))
    metrics = E.confusion(scored, 0.5)
    record = metrics.select(
        F.lit(config_id).cast("bigint").alias("config_id"),
        F.lit(json.dumps(config.reg_params)).alias("reg_params"),
        F.lit(json.dumps(config.vect_params)).alias("vect_params"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
        "accuracy", "precision", "recall")
    path = output or f"{run_folder(spark, 'chosen_config')}/config"
    (record.select(F.parse_json("reg_params").alias("reg_params"),
                   F.parse_json("vect_params").alias("vect_params"),
                   F.struct("accuracy", "precision", "recall").alias("metrics"))
     .coalesce(1).write.mode("overwrite").json(path))
    return record


def backtest_retraining(spark: SparkSession, root: str, config_id: int = 1, output: str | None = None) -> DataFrame:
    """Replay monthly retraining over the corpus' history: how well each month's model ranks that month's
    mail, and how well the model of the month before would have.

    The models are stored as tables of term weights at ``output``.
    """
    prepare_session(spark)
    rows = C.distinct_rows(read_table(spark, root, "spam_corpus").where("received_timestamp is not null"))
    config = load_config(read_table(spark, root, "model_configs"), config_id)
    path = run_folder(spark, "backtest")
    docs = T.documents(rows).select("email_id", F.trunc("received_timestamp", "month").alias("month"), "body", "y")
    write_table(docs, f"{path}/documents")
    return backtest(read_written(spark, f"{path}/documents", docs.schema), config, output or f"{path}/models")
