"""Imputation, scaling and ordinal encoding, fitted on training data and applied to any DataFrame."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, struct

from txrisk.functions import sql
from txrisk.ingest.snapshot import feature_columns
from txrisk.limits import INLINE_CATEGORIES
from txrisk.operators.joins import lookup_join
from txrisk.operators.ordering import add_group_row_numbers
from txrisk.operators.quantiles import Distributions
from txrisk.operators.wide import melt
from txrisk.session import run_concurrently
from txrisk.sources.scratch import checkpoint, stage
from txrisk.sources.tables import Folder, create_small_dataframe

FEATURE_SCHEMA = (
    "feature string, feature_no int, is_numeric boolean, fill_number double, fill_text string,"
    " categories array<string>, center double, spread double"
)

# Memory overhead per lookup table row, excluding the category string.
_ROW_OVERHEAD_BYTES = 64

# Inlined category lists are embedded in the query plan, so cap their byte size even at low cardinality.
_MAX_LIST_BYTES = 1 << 20


@dataclass(frozen=True)
class Feature:
    """Preprocessing parameters for a single feature.

    Missing values are imputed first. Numeric values are then scaled as (value - center) / spread, and
    categorical values are encoded as their category index, or -1 if unseen. Small category lists are
    inlined in ``categories``; larger ones are stored in a lookup table of size ``table_bytes``.
    """

    name: str
    is_numeric: bool
    fill_number: float = 0.0
    fill_text: str = ""
    categories: tuple[str, ...] = ()
    center: float = 0.0
    spread: float = 1.0
    n_categories: int = 0
    table_bytes: int = 0
    is_given: bool = True

    def filled_sql(self) -> str:
        """Return SQL for the raw value, falling back to the fill value if the value or column is missing."""
        value_expr = (
            cast_double_sql(self.name)
            if self.is_numeric
            else cast_string_sql(self.name)
        )
        fill_expr = (
            sql.numeric_literal(self.fill_number)
            if self.is_numeric
            else sql.text(self.fill_text)
        )
        return f"coalesce({value_expr}, {fill_expr})" if self.is_given else fill_expr

    def input_sql(self) -> str:
        """Return SQL for the model input as a non-null DOUBLE."""
        if self.table_bytes:
            return f"double(coalesce({sql.quote_identifier(self.code_column)}, -1))"
        if not self.is_numeric:
            return f"double(array_position({sql.array(map(sql.text, self.categories))}, {self.filled_sql()}) - 1)"
        if (self.center, self.spread) == (0, 1):
            return self.filled_sql()
        return f"(({self.filled_sql()} - {sql.numeric_literal(self.center)}) / {sql.numeric_literal(self.spread)})"

    def gathered_sql(self) -> str:
        """Return SQL for the encoded value of a categorical feature, or the raw value of a numeric one."""
        if not self.is_numeric:
            return self.input_sql()
        return f"double({sql.quote_identifier(self.name) if self.is_given else 'NULL'})"

    @property
    def code_column(self) -> str:
        return f"_code_of_{self.name}"


class ImputeScaleTransform(NamedTuple):
    """Reorders, imputes and scales a matrix from ``Preprocessor.gather``. Each field has one entry per feature."""

    sources: np.ndarray
    fills: np.ndarray
    centers: np.ndarray
    spreads: np.ndarray

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        values = matrix.take(self.sources, axis=1)
        np.copyto(values, self.fills, where=np.isnan(values))
        return self.scaled(values)

    def scaled(self, unscaled: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore", over="ignore"):
            return (unscaled - self.centers) / self.spreads


@dataclass(frozen=True)
class Preprocessor:
    """Fitted features in model input order, with a (feature, category, code) lookup for high-cardinality ones."""

    features: tuple[Feature, ...]
    codes: DataFrame | None = None

    @classmethod
    def fit(cls, train_df: DataFrame, fills_only: bool = False) -> "Preprocessor":
        """Fit all feature columns, ordered numeric then categorical. ``fills_only`` skips category encoding."""
        numeric_cols, categorical_cols = feature_columns(train_df)
        numeric_features, (categorical_features, codes) = run_concurrently(
            train_df.sparkSession,
            lambda: _fit_numeric_features(train_df, numeric_cols),
            lambda: _fit_categorical_features(train_df, categorical_cols, fills_only),
        )
        return cls((*numeric_features, *categorical_features), codes)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def feature_lists(self) -> dict[str, list[str]]:
        return {
            "numeric": [
                feature.name for feature in self.features if feature.is_numeric
            ],
            "categorical": [
                feature.name for feature in self.features if not feature.is_numeric
            ],
        }

    def unscaled(self) -> "Preprocessor":
        """Return a copy without standardisation, which tree models do not need."""
        return replace(
            self,
            features=tuple(
                replace(feature, center=0.0, spread=1.0) for feature in self.features
            ),
        )

    def given_only(self, columns: Collection[str]) -> "Preprocessor":
        """Return a copy that reads only ``columns``; all other features use their fill value."""
        features = (
            replace(feature, is_given=feature.name in columns)
            for feature in self.features
        )
        return replace(self, features=tuple(features))

    def with_fills(
        self, numeric_fills: Mapping[str, float], categorical_fills: Mapping[str, str]
    ) -> "Preprocessor":
        """Return a copy with the fill values of the given features overridden."""
        features = (
            replace(
                f,
                fill_number=numeric_fills.get(f.name, f.fill_number),
                fill_text=categorical_fills.get(f.name, f.fill_text),
            )
            for f in self.features
        )
        return replace(self, features=tuple(features))

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Join the lookup table codes that ``inputs_sql`` requires. The first column must be a row key."""
        for feature in self.features:
            if feature.table_bytes:
                lookup_df = self.codes.filter(col("feature") == feature.name).select(
                    "category", "code"
                )
                df = lookup_join(
                    df.withColumn("_category", expr(feature.filled_sql())),
                    lookup_df.toDF("_category", feature.code_column),
                    ["_category"],
                    df.columns[0],
                    feature.table_bytes,
                ).selectExpr(
                    *map(sql.quote_identifier, [*df.columns, feature.code_column])
                )
        return df

    def inputs_sql(self) -> str:
        """Return SQL for the model input array. Apply ``with_codes`` to the DataFrame first."""
        return sql.array(feature.input_sql() for feature in self.features)

    def scaled_sql(self, unscaled_expr: str) -> str:
        """Return SQL that standardises an input array produced by the ``unscaled`` preprocessor."""
        *_, centers, scales = (
            sql.array(map(sql.numeric_literal, params.tolist()))
            for params in self.completion()
        )
        return f"transform({unscaled_expr}, (value, no) -> (value - {centers}[no]) / {scales}[no])"

    def transform(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``passthrough_cols`` and the ``inputs`` array. The first passthrough column must be the row key."""
        feature_cols = (feature.name for feature in self.features if feature.is_given)
        projected_df = df.selectExpr(
            *map(
                sql.quote_identifier, dict.fromkeys([*passthrough_cols, *feature_cols])
            )
        )
        return self.with_codes(projected_df).selectExpr(
            *passthrough_cols, f"{self.inputs_sql()} AS inputs"
        )

    def gather(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Like ``transform``, but defer numeric imputation and scaling to ``completion``, vectorised in NumPy.

        Values are packed into one array before the lookup joins, so the joins do not copy them column by column.
        """
        inline_features, lookup_features = (
            [f for f in self.features if bool(f.table_bytes) == uses_lookup]
            for uses_lookup in (False, True)
        )
        inline_expr = sql.array(feature.gathered_sql() for feature in inline_features)
        required_cols = dict.fromkeys(
            [
                *passthrough_cols,
                *(feature.name for feature in lookup_features if feature.is_given),
            ]
        )
        encoded_df = self.with_codes(
            df.selectExpr(
                *map(sql.quote_identifier, required_cols),
                f"CAST({inline_expr} AS array<double>) AS _own",
            )
        )
        inputs_expr = (
            f"concat(_own, {sql.array(feature.gathered_sql() for feature in lookup_features)})"
            if lookup_features
            else "_own"
        )
        return encoded_df.selectExpr(*passthrough_cols, f"{inputs_expr} AS inputs")

    def completion(self) -> ImputeScaleTransform:
        column_order = np.argsort(
            [bool(feature.table_bytes) for feature in self.features], kind="stable"
        )
        params = [
            (f.fill_number, f.center, f.spread) if f.is_numeric else (np.nan, 0, 1)
            for f in self.features
        ]
        return ImputeScaleTransform(
            column_order.argsort(), *np.array(params, float).reshape(-1, 3).T.copy()
        )

    def to_rows(self) -> list[tuple]:
        """Serialise each feature as a row matching ``FEATURE_SCHEMA``."""
        return [
            (
                f.name,
                index,
                f.is_numeric,
                f.fill_number,
                f.fill_text,
                list(f.categories),
                f.center,
                f.spread,
            )
            for index, f in enumerate(self.features)
        ]

    @classmethod
    def from_rows(cls, rows: Sequence[Row], codes: DataFrame | None) -> "Preprocessor":
        """Deserialise the output of ``to_rows``. Only size statistics are collected from the lookup table."""
        sizes = (
            {}
            if codes is None
            else {
                row[0]: row[1:]
                for row in codes.groupBy("feature")
                .agg(*_category_size_aggs())
                .collect()
            }
        )

        def build_feature(row: Row) -> Feature:
            n_categories, table_bytes = sizes.get(row.feature, (len(row.categories), 0))
            return Feature(
                name=row.feature,
                is_numeric=row.is_numeric,
                fill_number=row.fill_number,
                fill_text=row.fill_text,
                categories=tuple(row.categories),
                center=row.center,
                spread=row.spread,
                n_categories=n_categories,
                table_bytes=table_bytes,
            )

        return cls(
            tuple(map(build_feature, sorted(rows, key=lambda row: row.feature_no))),
            codes if sizes else None,
        )

    def save(self, folder: Folder) -> None:
        """Save the features and lookup table as a new version of ``preprocessor``."""
        with folder.new_version("preprocessor") as path:
            create_small_dataframe(
                folder.spark, self.to_rows(), FEATURE_SCHEMA
            ).write.parquet(f"{path}/features.parquet")
            if self.codes is not None:
                self.codes.write.parquet(f"{path}/categories.parquet")

    @classmethod
    def load(cls, folder: Folder) -> "Preprocessor":
        latest_version = folder.latest("preprocessor")
        codes = (
            latest_version.read("categories")
            if latest_version.has("categories")
            else None
        )
        return cls.from_rows(latest_version.read("features").collect(), codes)


def cast_double_sql(name: str) -> str:
    return f"nanvl(double({sql.quote_identifier(name)}), NULL)"


def cast_string_sql(name: str) -> str:
    return f"string({sql.quote_identifier(name)})"


def _category_size_aggs() -> tuple[Column, Column]:
    return count("*").alias("n_categories"), F.sum(
        octet_length("category") + _ROW_OVERHEAD_BYTES
    ).alias("n_bytes")


def _fit_numeric_features(df: DataFrame, columns: Sequence[str]) -> list[Feature]:
    """Compute each column's exact median, and its mean and standard deviation after median imputation."""
    # The trailing constant series is never null, so its count is the total row count.
    array_expr = sql.array(
        [*(Feature(name, True).gathered_sql() for name in columns), "0D"]
    )
    distributions = Distributions(
        df, [*map(cast_double_sql, columns), "0D"] if columns else [], array_expr
    )
    features = []
    for index, (name, (median,)) in enumerate(
        zip(columns, distributions.quantiles([0.5]))
    ):
        if median is None:
            features.append(Feature(name, True))
            continue
        mean, variance = distributions.moments(index)
        missing_rate = 1 - distributions.counts[index] / distributions.counts[-1]
        delta = median - mean
        stddev = ((1 - missing_rate) * (variance + missing_rate * delta * delta)) ** 0.5
        features.append(
            Feature(
                name,
                True,
                median,
                center=mean + missing_rate * delta,
                spread=stddev or 1.0,
            )
        )
    return features


def _fit_categorical_features(
    df: DataFrame, columns: Sequence[str], fills_only: bool
) -> tuple[list[Feature], DataFrame | None]:
    """Compute each column's mode and sorted categories. Only lists within the size limits are collected."""
    if not columns:
        return [], None
    # The trailing constant series is never null, so its presence shows that the input is non-empty.
    long_df = melt(df, [*map(cast_string_sql, columns), "''"])
    counts_df = checkpoint(
        long_df.groupBy("series_no", col("value").alias("category")).count()
    )
    mode = F.min(struct(-col("count"), "category"))["category"].alias("mode")
    summaries = {
        row.series_no: row
        for row in counts_df.groupBy("series_no")
        .agg(mode, *_category_size_aggs())
        .collect()
    }
    has_rows = summaries.pop(len(columns), None) is not None
    if fills_only:
        modes = (
            summaries[index].mode if index in summaries else ""
            for index in range(len(columns))
        )
        return [
            Feature(name, False, fill_text=mode) for name, mode in zip(columns, modes)
        ], None

    inline_limit = INLINE_CATEGORIES.of(df.sparkSession)
    inline_categories = {
        index: []
        for index, size in summaries.items()
        if size.n_categories <= inline_limit and size.n_bytes <= _MAX_LIST_BYTES
    }
    for index, category, _ in counts_df.filter(
        col("series_no").isin(list(inline_categories))
    ).collect():
        inline_categories[index].append(category)

    def build_feature(index: int, name: str) -> Feature:
        if index not in summaries:
            return Feature(
                name, False, categories=("",) * has_rows, n_categories=int(has_rows)
            )
        summary = summaries[index]
        feature = Feature(
            name, False, fill_text=summary.mode, n_categories=summary.n_categories
        )
        if index in inline_categories:
            return replace(feature, categories=tuple(sorted(inline_categories[index])))
        return replace(feature, table_bytes=summary.n_bytes)

    features = [build_feature(index, name) for index, name in enumerate(columns)]
    lookup_indices = [index for index in summaries if index not in inline_categories]
    return features, (
        _build_category_lookup(
            counts_df.filter(col("series_no").isin(lookup_indices)), columns
        )
        if lookup_indices
        else None
    )


def _build_category_lookup(
    categories_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    feature_expr = f"{sql.array(map(sql.text, columns))}[series_no] AS feature"
    return stage(
        add_group_row_numbers(categories_df, ["series_no"], ["category"]).selectExpr(
            feature_expr, "category", "place - 1 AS code"
        )
    )
