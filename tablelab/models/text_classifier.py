"""An L2-regularized logistic regression text classifier with one feature per term."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablelab.frames import project
from tablelab.functions.arrays import sparse_vector
from tablelab.functions.sql import double, quoted
from tablelab.models.term_blocks import list_term_indices
from tablelab.models.term_matrix import TermMatrix
from tablelab.operators.ordering import add_row_numbers
from tablelab.sources.tables import materialize_to_parquet

_TOLERANCE = 1e-6
# MLlib requires an iteration limit, but the loss is strictly convex, so the fit always converges.
_MAX_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class TextClassifier:
    """A fitted text classifier. ``terms`` maps each ``term`` to its feature ``index``.

    With an empty vocabulary or a single class, ``model`` is None and scoring uses ``base_rate``.
    """

    terms: DataFrame
    base_rate: float
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, matrix: TermMatrix, label_col: str, penalty: float = 3.0
    ) -> TextClassifier:
        """Fit a 0/1 label to convergence on all documents, using their frequent terms as features.

        ``penalty`` is the L2 weight relative to the summed loss, so its effect shrinks as the
        dataset grows.
        """
        if not penalty > 0:
            raise ValueError("The penalty must be positive.")
        numbered_df = add_row_numbers(
            matrix.own_terms().select("term").distinct(), ["term"], "place", 0
        )
        terms_df = project(numbered_df, ["term"], index="int(place)")
        summary_df = matrix.rows.selectExpr(
            "count(*)", f"coalesce(avg({quoted(label_col)}), 0.5D)"
        )
        (n, base_rate), n_terms = summary_df.first(), terms_df.count()
        if not n_terms or base_rate in (0, 1):
            return cls(terms_df, base_rate, None)
        estimator = LogisticRegression(
            labelCol=label_col,
            regParam=penalty / n,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        return cls(
            terms_df,
            base_rate,
            estimator.fit(
                materialize_to_parquet(_features(matrix, terms_df, n_terms), "features")
            ),
        )

    def score(self, matrix: TermMatrix) -> DataFrame:
        """Return each document's passthrough columns with its ``probability`` of class 1."""
        passthrough_cols = matrix.carried.names
        if self.model is None:
            return project(
                matrix.rows, passthrough_cols, probability=double(self.base_rate)
            )
        scored_df = self.model.transform(
            _features(matrix, self.terms, self.model.numFeatures)
        )
        scored_df = scored_df.withColumn(
            "probability", vector_to_array(scored_df.probability)[1]
        )
        return project(scored_df, [*passthrough_cols, "probability"])


def _features(matrix: TermMatrix, terms_df: DataFrame, n_terms: int) -> DataFrame:
    """Build an L2-normalized binary bag-of-words vector for each document."""
    schema = StructType([*matrix.carried, *StructType.fromDDL("_indices array<int>")])
    indexed_df = matrix.map_blocks(
        matrix.listed(terms_df).drop("term"), list_term_indices, schema
    )
    values_expr = "array_repeat(1 / sqrt(greatest(size(_indices), 1)), size(_indices))"
    features = sparse_vector(n_terms, "_indices", values_expr)
    return indexed_df.withColumn("features", features).drop("_indices")
