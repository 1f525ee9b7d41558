"""Column expressions shared by the plans: text defaults, English date labels,
the platform's code lists and the parsing of typed form values."""
