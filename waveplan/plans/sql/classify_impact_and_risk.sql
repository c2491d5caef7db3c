-- The offline stand-in for a language model applies the fixed rules to the figures in each prompt.
SELECT * FROM ${rule_based_labels}
