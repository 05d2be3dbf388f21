"""Expression builders and naming rules shared by the operators."""
