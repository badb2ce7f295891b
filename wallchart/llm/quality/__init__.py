"""Score document quality with weak supervision: apply rules, estimate their accuracies and classify by posterior."""
