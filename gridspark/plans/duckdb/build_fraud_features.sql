SELECT * FROM fraud_features
