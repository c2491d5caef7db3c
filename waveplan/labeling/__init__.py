"""Impact labels, risk labels and rationales, generated by rules, a language model or a trained classifier."""
