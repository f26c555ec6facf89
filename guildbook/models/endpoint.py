"""An HTTP client for hosted models that implement the chat-completions API."""

import json
import os
import urllib.request

from pyspark.sql import SparkSession

from guildbook.models.base import ModelUnavailable
from guildbook.models.chat import ChatClient, ChatModel

URL_SETTING = "spark.guildbook.model.url"
NAME_SETTING = "spark.guildbook.model.name"
API_KEY_ENV_VAR = "GUILDBOOK_API_KEY"


def hosted_model(
    url: str, name: str, api_key_env_var: str = API_KEY_ENV_VAR, timeout: float = 60.0
) -> ChatModel:
    """Create a ``ChatModel`` for the model ``name`` at a chat-completions ``url``.

    Each process reads the API key from its own environment, so it is never serialized into a task or query plan.
    """

    def connect() -> ChatClient:
        if not os.environ.get(api_key_env_var):
            raise LookupError(
                f"the environment variable {api_key_env_var} holds no key"
            )
        headers = {
            "Authorization": f"Bearer {os.environ[api_key_env_var]}",
            "Content-Type": "application/json",
        }

        def complete(messages: list[dict[str, str]]) -> str:
            request = urllib.request.Request(
                url, json.dumps({"model": name, "messages": messages}).encode(), headers
            )
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return json.load(response)["choices"][0]["message"]["content"]

        return complete

    return ChatModel(name, connect)


def get_configured_model(spark: SparkSession) -> ChatModel:
    """Return the hosted model set in the session config. Raises ``ModelUnavailable`` if none is configured."""
    url = spark.conf.get(URL_SETTING, None)
    name = spark.conf.get(NAME_SETTING, None)
    if not (url and name):
        raise ModelUnavailable(
            f"Set {URL_SETTING} and {NAME_SETTING} to name a hosted model"
        )
    return hosted_model(url, name)
