"""Training data, classifiers, anomaly detectors and their evaluation."""
