"""Multi-step minibatch gradient descent on a distributed model.

Each step applies the update rule from :mod:`duelrank.operators.updates`. Repeating that module's
joins would sort and rewrite every vector row by row on each step. Instead, as in block-wise matrix
factorization, a run partitions its data once up front:

* Users and movies are separately hash-partitioned into *shards* of bounded size.
* Each minibatch is split by user shard into *blocks* of bounded size. A hot user or movie simply
  spans several blocks.

A step then takes two shuffles. Blocks receive the vectors they requested and sum their updates per
user and movie; shards apply the mean updates and serve the next minibatch's requests. Vectors are
never broadcast or collected, so neither users nor movies need to fit on a single node. The test set
and multiple *trials* with different hyperparameters share the same shuffles.

In a large run, each block is co-located with its user shard, and the shards stay cached in place.
Only triples, movie vectors and movie updates are then shuffled, and shuffle files are cleaned up
after every step. The cache holds both the pre-step and post-step version of each shard.

After each *window* of a few steps, the shards are checkpointed to the shared folder, which
truncates the lineage and bounds recomputation after an executor loss. A window processes only the
entities it references, so the cost of a step depends on the minibatch size, not the model size.
"""

__all__ = []
