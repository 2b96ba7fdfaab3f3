"""Class imbalance handling for fraud models: class weights, synthetic oversampling and threshold tuning."""
