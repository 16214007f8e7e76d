"""Train, compare, save and apply churn models. Every model is fitted on the full training set, without sampling."""
