"""Model input columns and their numeric encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from chalkline.operators.keyed import join_lookup

# One-hot encoding is cheapest for categorical columns with at most this many distinct values.
LOW_CARDINALITY_THRESHOLD = 16

CategoryLevels = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Inputs:
    """The label and feature columns of a prediction task. The columns must not contain nulls.

    ``numbers`` are numeric or boolean. ``identities`` hold team names, which are only meaningful within
    ``scope``; ``categories`` hold strings with the same meaning in every scope. Both may have any
    cardinality. A *role* is an identity or one of the ``large_categories``. Its learned parameters are
    stored in a table with one row per value.
    """

    label: str
    numbers: Sequence[str]
    identities: Sequence[str] = ()
    categories: Sequence[str] = ()
    scope: Sequence[str] = ("league_id",)
    large_categories: Sequence[str] = ()

    @property
    def roles(self) -> list[str]:
        """The columns whose per-value weights are stored in a table."""
        return [*self.identities, *self.large_categories]

    @property
    def columns(self) -> list[str]:
        """Every column that the task reads."""
        return [*self.scope, *self.roles, *self.categories, *self.numbers, self.label]

    @property
    def level_key(self) -> list[str]:
        """The key columns of a table with one row per ``role`` and value. The scope is null for categories."""
        return [*self.scope, "role", "level"]

    def fitted_to(self, df: DataFrame) -> tuple[Inputs, CategoryLevels]:
        """Return a copy with high-cardinality categories moved to ``large_categories``, and the levels of the rest."""
        distinct_rows = {
            name: df.select(name)
            .dropna()
            .distinct()
            .take(LOW_CARDINALITY_THRESHOLD + 1)
            for name in self.categories
        }
        low_cardinality = {
            name: sorted(level for (level,) in rows)
            for name, rows in distinct_rows.items()
            if len(rows) <= LOW_CARDINALITY_THRESHOLD
        }
        high_cardinality = (
            *self.large_categories,
            *[name for name in self.categories if name not in low_cardinality],
        )
        return (
            replace(
                self,
                categories=tuple(low_cardinality),
                large_categories=high_cardinality,
            ),
            low_cardinality,
        )

    def numeric(self, categories: CategoryLevels) -> list[Column]:
        """Return the numeric features as doubles, followed by a one-hot indicator for each category level."""
        indicators = [
            col(name).eqNullSafe(level)
            for name in self.categories
            for level in categories[name]
        ]
        return [
            column.cast("double") for column in (*map(col, self.numbers), *indicators)
        ]

    def level(self, role: str) -> Column:
        """Return the ``level_key`` of a row's value in ``role`` as a struct."""
        scope = [
            when(lit(role in self.identities), col(name)).alias(name)
            for name in self.scope
        ]
        return struct(
            *scope, lit(role).alias("role"), col(role).cast("string").alias("level")
        )

    def per_level(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Explode each row into one row per role, containing ``level_key`` and ``columns``."""
        if not self.roles:
            return df.limit(0).select(
                *self.scope, lit("").alias("role"), lit("").alias("level"), *columns
            )
        return df.select(inline(array(*map(self.level, self.roles))), *columns)

    def attach(
        self, df: DataFrame, levels_df: DataFrame
    ) -> tuple[DataFrame, list[Column]]:
        """Join ``levels_df`` once per role. Return the result and each role's ``weight``, 0 for unseen values."""
        joined_df, weights = self.join_levels(df, levels_df, col("weight"))
        return joined_df, [coalesce(weight, lit(0.0)) for weight in weights]

    def join_levels(
        self, df: DataFrame, levels_df: DataFrame, value: Column, by: Sequence[str] = ()
    ) -> tuple[DataFrame, list[Column]]:
        """Join ``levels_df`` once per role, with extra join keys ``by``. Return the result and each role's ``value``.

        The schedule limits the number of rows per team, so only category join keys can be skewed.
        """
        for role in self.roles:
            keys = [*self.scope, *by] if role in self.identities else list(by)
            role_df = levels_df.filter(col("role") == role).select(
                *keys, col("level").alias(role), value.alias(f"_{role}")
            )
            df = (
                df.join(role_df, [*keys, role], "left")
                if role in self.identities
                else join_lookup(df, role_df, [*keys, role])
            )
        return df, [col(f"_{role}") for role in self.roles]
