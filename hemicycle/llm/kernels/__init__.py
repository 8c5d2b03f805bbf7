"""Compute kernels that run locally within a task on a single batch, tile or pool."""

from pyspark import cloudpickle

from hemicycle.llm import kernels

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(kernels)
