"""Dating profile analysis: employment status classification and essay topic modelling."""
