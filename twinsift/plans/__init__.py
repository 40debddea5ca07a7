"""End-to-end jobs that read input and persist their results to an output folder (see ``twinsift.sources.store``)."""
