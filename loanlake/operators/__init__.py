"""DataFrame operators: pure ``DataFrame -> DataFrame`` transforms, no I/O."""
