"""Training and tuning of elastic-net multinomial logistic regression. The entry point is `training_sets`."""
