"""Statistical models of traffic at detectors, fitted and applied by Spark jobs."""
