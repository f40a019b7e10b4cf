"""Random forest models that predict the air-quality index: training, persistence and scoring."""
