"""The NumPy arithmetic that tasks apply to their own block of a matrix."""

from pyspark import cloudpickle

from hemicycle.linalg import batches, counts, eigen, nearest, sparse

# These modules travel with the tasks that use them, so executors need not have the package.
cloudpickle.register_pickle_by_value(batches)
cloudpickle.register_pickle_by_value(counts)
cloudpickle.register_pickle_by_value(eigen)
cloudpickle.register_pickle_by_value(nearest)
cloudpickle.register_pickle_by_value(sparse)
