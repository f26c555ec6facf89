"""Labels and thresholds shared by the stored tables."""

# Persona labels offered to the model. Replies are stored as is, even if the label is not listed here.
MENTOR = "Mentor Material"
SEEKER = "Needs Guidance"
PASSIVE = "Passive"
LEARNER = "Active Learner"
EXPERT = "Expert Contributor"
KNOWN_PERSONAS = (MENTOR, SEEKER, PASSIVE, LEARNER, EXPERT)

# Fallback labels stored when no attempt returns a usable reply.
UNKNOWN_PERSONA = "Unknown"
ERROR_PERSONA = "Error"
FALLBACK_PERSONAS = (UNKNOWN_PERSONA, ERROR_PERSONA)

# Classifications with confidence strictly below this threshold need review.
REVIEW_THRESHOLD = 0.5

# Model call outcomes.
OK = "ok"
CALL_FAILED = "call_failed"
INVALID_JSON = "invalid_json"
BAD_SHAPE = "bad_shape"
UNSTORABLE = "unstorable"
RETRYABLE_OUTCOMES = (CALL_FAILED, INVALID_JSON, BAD_SHAPE)

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# Audit log stages and statuses.
INGESTION = "ingestion"
ENRICHMENT = "enrichment"
SUCCESS = "success"
ERROR = "error"

# Enrichment run statuses.
IN_PROGRESS = "in_progress"
COMPLETED = "completed"
ROLLED_BACK = "rolled_back"
