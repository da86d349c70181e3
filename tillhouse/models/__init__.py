"""Models trained on warehouse data: segmentation, prediction, recommendation and outlier detection."""
