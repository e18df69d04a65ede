"""Study dates and thresholds, used as job defaults."""

STUDY_YEARS = range(2016, 2025)

# Instant payments were launched in November 2020, so 2021 is the first full post-launch year.
LAUNCH_MONTH = 202011
LAST_MONTH = 202412
FIRST_POST_YEAR = 2021

# Adoption is measured over a municipality's first months and normalized by its launch-year population.
EARLY_MONTHS = 6
POPULATION_YEAR = 2020

# Number of bins for each quantile split of the adoption ranking.
QUANTILE_BINS = {"tercil": 3, "quartil": 4, "quintil": 5}
MAIN_TREATMENT = "treat_quintil"

# Covariates predate the launch; the education index is available only for census years.
COVARIATE_YEAR = 2019
CENSUS_YEAR = 2010

# Controls closer than this to a treated municipality may be exposed to spillover effects.
BUFFER_KM = 30.0
# Maximum difference between matched units, in standard deviations.
CALIPER = 0.25
