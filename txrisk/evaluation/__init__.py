"""Model evaluation: exact precision-recall and ROC curves, ranking metrics and operating thresholds."""
