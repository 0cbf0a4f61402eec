"""Models trained on the fact tables: fraud scoring, score imputation, segmentation and anomaly detection."""
