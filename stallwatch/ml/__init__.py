"""Training and evaluation of models that predict the next recorded price."""
