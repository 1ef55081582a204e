"""The clinical columns of an exam and their roles in analysis and modelling."""

# The 14 clinical columns and their declared types, in table and CSV column order.
CLINICAL_TYPES = {
    "age": "double",  # years
    "sex": "int",  # 0 female, 1 male
    "cp": "int",  # chest pain type
    "trestbps": "double",  # resting blood pressure, mmHg
    "chol": "double",  # cholesterol, mg/dl
    "fbs": "int",  # 1 if fasting blood sugar is high
    "restecg": "int",  # resting ECG finding
    "thalach": "double",  # maximum heart rate during exercise
    "exang": "int",  # 1 for exercise-induced angina
    "oldpeak": "double",  # exercise-induced ST depression
    "slope": "int",  # slope of the ST segment
    "ca": "double",  # number of vessels marked in the scan
    "thal": "int",  # scan finding
    "target": "int",  # severity class
}

TARGET = "target"
CLINICAL_COLUMNS = tuple(CLINICAL_TYPES)
FEATURE_COLUMNS = tuple(name for name in CLINICAL_COLUMNS if name != TARGET)
CODED_COLUMNS = tuple(name for name in FEATURE_COLUMNS if CLINICAL_TYPES[name] == "int")

# Classifier inputs, in feature vector order.
CATEGORICAL_COLUMNS = ("cp", "thal", "slope")
NUMERIC_COLUMNS = ("age", "trestbps", "chol", "thalach", "oldpeak")

# Severity ranges from 0 (no disease) to 4.
N_CLASSES = 5

# Valid codes, as defined by the exam form.
VALID_CODES = {
    "sex": (0, 1),
    "cp": (1, 2, 3, 4),
    "fbs": (0, 1),
    "restecg": (0, 1, 2),
    "exang": (0, 1),
    "slope": (1, 2, 3),
    "ca": (0, 1, 2, 3),
    "thal": (3, 6, 7),
}

# Deliberately wide, inclusive bounds for adult measurements.
PLAUSIBLE_RANGES = {
    "age": (18, 110),
    "trestbps": (60, 260),
    "chol": (50, 700),
    "thalach": (40, 230),
    "oldpeak": (-4, 10),
}
