"""A factorisation machine (Rendle, 2010) for binary classification, trained on Spark by parameter averaging.

Each feature has a linear weight and a short latent factor vector. The interaction between two
features is the dot product of their vectors. The sum over all pairs equals half of (square of the
sum minus sum of the squares), so scoring is linear in the number of active features.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wardlake.llm.workers import distribute_package

# Training examples per shard, and SGD steps per shard between rounds of parameter averaging.
SHARD_EXAMPLES = 2000
SHARD_STEPS = 4000


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier. ``parameters`` has one row per feature: its weight, then its latent factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: int,
        rank: int = 8,
        passes: int = 3,
        learning_rate: float = 0.05,
        l2_penalty: float = 1e-4,
        seed: int = 0,
    ) -> "FactorisationMachine":
        """Minimise logistic loss on materialised rows of distinct ``indices``, ``values`` and a 0/1 ``label``.

        In each epoch, every shard runs stochastic gradient descent from the same parameters and the
        results are averaged (McDonald, Hall and Mann, 2010). Sharding and ordering are derived from
        the data, so training is deterministic. With no training data, every probability is 0.5.
        """
        spark = train_df.sparkSession
        num_shards = math.ceil(train_df.count() / SHARD_EXAMPLES)
        parameters = np.zeros((features, 1 + rank), np.float32)
        if not num_shards:
            return cls(parameters)
        distribute_package(spark)
        parameters[:, 1:] = np.random.default_rng(seed).normal(
            0, 0.01, (features, rank)
        )
        row_hash = xxhash64(lit(seed), "indices", "values", "label")
        sharded_df = train_df.select(
            "indices", "values", "label", row_hash.alias("lot")
        )
        sharded_df = sharded_df.withColumn("shard", pmod("lot", lit(num_shards)))

        for epoch in range(passes):
            broadcast_params, step_size = spark.sparkContext.broadcast(
                parameters
            ), learning_rate / (1 + epoch)

            def train_shard(shard: pa.Table) -> pa.Table:
                model = cls(broadcast_params.value.copy())
                model._descend(
                    shard.sort_by("lot"),
                    step_size,
                    l2_penalty,
                    np.random.default_rng([seed, epoch]),
                )
                return pa.table(
                    {
                        "shard": shard["shard"][:1],
                        "parameters": [model.parameters.tobytes()],
                    }
                )

            results = (
                sharded_df.repartition(4 * num_shards, "shard")
                .groupBy("shard")
                .applyInArrow(train_shard, "shard bigint, parameters binary")
                .collect()
            )
            broadcast_params.unpersist()
            shard_params = [
                np.frombuffer(param_bytes, np.float32)
                for _, param_bytes in sorted(results)
            ]
            parameters = np.mean(shard_params, axis=0).reshape(parameters.shape)
        return cls(parameters)

    def margin(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the log odds of label 1."""
        return _margin(self.parameters[indices] * values[:, None])

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        return _logistic(self.margin(indices, values))

    def _descend(
        self,
        shard: pa.Table,
        step_size: float,
        l2_penalty: float,
        rng: np.random.Generator,
    ) -> None:
        indices, values, labels = (
            shard[name].to_numpy() for name in ("indices", "values", "label")
        )
        for row in np.resize(
            rng.permutation(len(labels)), max(SHARD_STEPS, len(labels))
        ):
            active_params = self.parameters[indices[row]]
            feature_values = values[row][:, None]
            terms = active_params * feature_values
            gradients = terms.sum(axis=0) - terms
            gradients[:, 0] = 1
            error = _logistic(_margin(terms)) - float(labels[row])
            self.parameters[indices[row]] = active_params - step_size * (
                error * feature_values * gradients + l2_penalty * active_params
            )


def _margin(terms: np.ndarray) -> float:
    sums, factors = terms.sum(axis=0), terms[:, 1:]
    return float(sums[0] + (sums[1:] @ sums[1:] - (factors * factors).sum()) / 2)


def _logistic(margin: float) -> float:
    return (1 + math.tanh(margin / 2)) / 2
